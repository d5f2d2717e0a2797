SELECT commodity_name, CAST(full_timestamp AS DATE) AS price_date, max(full_timestamp) AS last_ts,
  arg_max(price_usd, full_timestamp) AS price_usd
FROM (/*gold_history_rows*/) GROUP BY 1, 2
