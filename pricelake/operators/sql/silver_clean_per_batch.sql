SELECT ingest_seq, batch_id, commodity_name, price_usd, "timestamp", source, year, month, day,
  coalesce(round_even((px / lag(px) OVER (PARTITION BY file_name, landed_at, commodity_name ORDER BY "timestamp", ingest_seq) - 1)
    * 100 * 1e4, 0) / 1e4, 0.0) AS price_change_pct
FROM (/*silver_cleaned*/)
