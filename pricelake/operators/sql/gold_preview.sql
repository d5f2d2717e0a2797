SELECT row_number() OVER (ORDER BY full_timestamp, commodity_name) AS position,
  commodity_name, full_timestamp AS "timestamp", price_usd,
  (SELECT count(*) FROM (/*gold_history_rows*/)) AS total_rows
FROM (/*gold_history_rows*/) ORDER BY full_timestamp, commodity_name LIMIT 5
