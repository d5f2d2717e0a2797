SELECT commodity_name, full_timestamp, price_usd
FROM fact_commodity_price
JOIN dim_commodity USING (commodity_id)
JOIN dim_time USING (time_id)
