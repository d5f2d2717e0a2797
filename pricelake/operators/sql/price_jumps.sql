SELECT ingest_seq, commodity_name, "timestamp", price_usd, price_change_pct
FROM (/*silver_rows*/) WHERE abs(price_change_pct) >= 5.0
