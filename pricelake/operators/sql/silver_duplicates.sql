SELECT commodity_name, "timestamp", count(*) AS duplicate_rows
FROM (/*silver_cleaned*/) GROUP BY 1, 2 HAVING count(*) > 1
