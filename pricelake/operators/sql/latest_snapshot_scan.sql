WITH files AS (
  SELECT file_name, max(landed_at) AS landed_at FROM bronze_prices
  WHERE regexp_full_match(file_name, 'bronze_prices_.*\.csv') GROUP BY file_name
  ORDER BY file_name DESC LIMIT 1)
SELECT b.ingest_seq, b.file_name, b.commodity_name, b.price_usd, b."timestamp", b.source
FROM bronze_prices b JOIN files f ON b.file_name = f.file_name AND b.landed_at = f.landed_at
