SELECT commodity_name, max(full_timestamp) AS full_timestamp, arg_max(price_usd, full_timestamp) AS price_usd,
  row_number() OVER (ORDER BY commodity_name) AS position
FROM (/*gold_history_rows*/) GROUP BY commodity_name
