SELECT 'dim_commodity' AS table_name, count(*) AS rows_count FROM dim_commodity
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_commodity_price', count(*) FROM fact_commodity_price
