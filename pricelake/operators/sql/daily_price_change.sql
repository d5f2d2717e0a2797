SELECT commodity_name, price_date, close,
  lag(close) OVER (PARTITION BY commodity_name ORDER BY price_date) AS prev_close,
  100 * (CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY commodity_name ORDER BY price_date) AS DOUBLE) - 1) AS change_pct
FROM (SELECT commodity_name, CAST(full_timestamp AS DATE) AS price_date, arg_max(price_usd, full_timestamp) AS close
      FROM (/*gold_history_rows*/) GROUP BY 1, 2)
