SELECT ingest_seq, batch_id, commodity_name, price_usd, "timestamp", source
FROM (SELECT *, row_number() OVER (PARTITION BY commodity_name, market_ts, source ORDER BY ingest_seq) AS rn
      FROM (/*bronze_parsed*/)) WHERE rn = 1
