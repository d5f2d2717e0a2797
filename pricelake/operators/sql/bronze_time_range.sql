SELECT commodity_name, min(market_ts) AS min_ts, max(market_ts) AS max_ts FROM (/*bronze_parsed*/) GROUP BY 1
