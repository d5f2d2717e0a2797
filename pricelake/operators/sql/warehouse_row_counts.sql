SELECT 'bronze_rows' AS check_name, count(*) AS value FROM bronze_prices
UNION ALL SELECT 'silver_rows', count(*) FROM (/*silver_cleaned*/)
UNION ALL SELECT 'gold_fact_rows', count(*) FROM fact_commodity_price
UNION ALL SELECT 'dim_commodity_rows', count(*) FROM dim_commodity
UNION ALL SELECT 'dim_time_rows', count(*) FROM dim_time
