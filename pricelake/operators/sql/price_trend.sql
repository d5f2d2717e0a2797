SELECT commodity_name, full_timestamp, price_usd,
  row_number() OVER (PARTITION BY commodity_name ORDER BY full_timestamp) AS seq
FROM (/*gold_history_rows*/)
