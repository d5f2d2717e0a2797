SELECT commodity_name, full_timestamp AS "timestamp", price_usd,
  row_number() OVER (ORDER BY full_timestamp, commodity_name) AS position
FROM (/*gold_history_rows*/)
