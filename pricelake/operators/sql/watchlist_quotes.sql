SELECT w.position, r.name, r.current_price, r.today_high, r.today_low, r.date, r.time, r.price_change_pct
FROM (/*quote_report*/) r
JOIN (VALUES (1, 'Gold'), (2, 'Silver'), (3, 'Natural Gas'), (4, 'Crude Oil')) AS w(position, name) ON r.name = w.name
