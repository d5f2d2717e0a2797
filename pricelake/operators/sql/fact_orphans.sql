-- Facts with an id that its dimension doesn't list.
SELECT count(*) AS issues
FROM fact_commodity_price
WHERE commodity_id NOT IN (SELECT commodity_id FROM dim_commodity)
   OR time_id NOT IN (SELECT time_id FROM dim_time)
