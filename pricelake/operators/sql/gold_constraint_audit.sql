SELECT 'dim_commodity_name_repeated' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS n FROM dim_commodity GROUP BY commodity_name HAVING count(*) > 1)
UNION ALL
SELECT 'dim_time_timestamp_repeated', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM dim_time GROUP BY full_timestamp HAVING count(*) > 1)
UNION ALL
SELECT 'fact_pair_repeated', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM fact_commodity_price GROUP BY commodity_id, time_id HAVING count(*) > 1)
UNION ALL
SELECT 'fact_missing_commodity', count(*) FROM fact_commodity_price f
WHERE NOT EXISTS (SELECT 1 FROM dim_commodity c WHERE c.commodity_id = f.commodity_id)
UNION ALL
SELECT 'fact_missing_time', count(*) FROM fact_commodity_price f
WHERE NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.time_id = f.time_id)
UNION ALL
SELECT 'fact_price_not_positive', count(*) FILTER (WHERE price_usd IS NULL OR NOT (price_usd > 0))
FROM fact_commodity_price
