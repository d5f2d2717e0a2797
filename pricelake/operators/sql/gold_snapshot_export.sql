SELECT commodity_name, full_timestamp, price_usd,
  row_number() OVER (ORDER BY full_timestamp DESC, commodity_name) AS position
FROM (/*gold_history_rows*/)
