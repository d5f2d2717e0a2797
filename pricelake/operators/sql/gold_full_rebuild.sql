SELECT commodity_name, "timestamp" AS full_timestamp, arg_min(price_usd, ingest_seq) AS price_usd
FROM (/*silver_cleaned*/) GROUP BY 1, 2
