SELECT commodity_name, "timestamp", row_number() OVER arrivals AS version, price_usd, source,
  ingest_seq AS first_ingest_seq, landed_at AS known_from, lead(landed_at) OVER arrivals AS known_to
FROM (SELECT *, lag(price_usd) OVER (PARTITION BY commodity_name, "timestamp" ORDER BY ingest_seq) AS before
      FROM (/*silver_cleaned*/))
WHERE before IS DISTINCT FROM price_usd
WINDOW arrivals AS (PARTITION BY commodity_name, "timestamp" ORDER BY ingest_seq)
