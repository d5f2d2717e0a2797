SELECT ingest_seq, batch_id, commodity_name, price_usd, "timestamp", source, year, month, day, price_change_pct
FROM (SELECT *, row_number() OVER (PARTITION BY commodity_name, "timestamp" ORDER BY ingest_seq) AS rn
      FROM (/*silver_rows*/)) WHERE rn = 1
