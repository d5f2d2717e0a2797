SELECT count(*) FILTER (WHERE commodity_name IS NULL OR price_usd IS NULL OR "timestamp" IS NULL OR source IS NULL) AS null_issues
FROM bronze_prices
