SELECT ingest_seq, commodity_name, "timestamp", CAST(epoch(seen) - epoch("timestamp") AS BIGINT) AS lag_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY commodity_name ORDER BY ingest_seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM (/*silver_cleaned*/))
WHERE seen > "timestamp"
