SELECT commodity_name, "timestamp" AS full_timestamp, arg_min(price_usd, ingest_seq) AS price_usd,
  min(ingest_seq) AS first_ingest_seq
FROM (/*silver_cleaned*/) s
WHERE NOT EXISTS (SELECT 1 FROM (/*gold_history_rows*/) h
                  WHERE h.commodity_name = s.commodity_name AND h.full_timestamp = s."timestamp")
GROUP BY 1, 2
