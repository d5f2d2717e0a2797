SELECT commodity_name, count(*) AS rows_count FROM bronze_prices GROUP BY 1
