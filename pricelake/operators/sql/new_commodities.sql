SELECT DISTINCT commodity_name FROM (/*silver_cleaned*/)
WHERE commodity_name NOT IN (SELECT commodity_name FROM dim_commodity)
