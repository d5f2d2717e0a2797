SELECT 'row_count' AS check_name, check_name AS subject, value FROM (/*warehouse_row_counts*/)
UNION ALL
SELECT 'null_issues', 'silver',
  count(*) FILTER (WHERE commodity_name IS NULL OR price_usd IS NULL OR "timestamp" IS NULL OR source IS NULL)
FROM (/*silver_cleaned*/)
UNION ALL
SELECT 'orphans', 'gold_fact', issues FROM (/*fact_orphans*/)
UNION ALL
SELECT 'duplicates', commodity_name || ' @ ' || strftime("timestamp", '%Y-%m-%d %H:%M:%S'), duplicate_rows
FROM (/*top_duplicates*/)
UNION ALL
SELECT 'freshness_hours', commodity_name, age_hours FROM (/*freshness_hours*/)
