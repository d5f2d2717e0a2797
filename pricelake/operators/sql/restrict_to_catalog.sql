SELECT * FROM (/*silver_rows*/) s
WHERE s.commodity_name IN (SELECT commodity_name FROM commodity_catalog)
