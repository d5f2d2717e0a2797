SELECT commodity_name, price_usd, full_timestamp,
  row_number() OVER (ORDER BY price_usd DESC, commodity_name) AS position
FROM (SELECT commodity_name, max(full_timestamp) AS full_timestamp, arg_max(price_usd, full_timestamp) AS price_usd
      FROM (/*gold_history_rows*/) GROUP BY commodity_name)
