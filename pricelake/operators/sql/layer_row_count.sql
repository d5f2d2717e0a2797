SELECT 'bronze' AS layer, count(*) AS rows_count FROM bronze_prices
UNION ALL SELECT 'silver', count(*) FROM (/*silver_cleaned*/)
