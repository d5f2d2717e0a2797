SELECT commodity_name, max("timestamp") AS latest_ts FROM (/*silver_cleaned*/) GROUP BY 1
