SELECT commodity_name, market_ts, source, count(*) AS duplicate_rows
FROM (/*bronze_parsed*/) GROUP BY 1, 2, 3 HAVING count(*) > 1
