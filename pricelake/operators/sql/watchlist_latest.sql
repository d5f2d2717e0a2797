SELECT w.position, h.commodity_name, max(h.full_timestamp) AS full_timestamp,
  arg_max(h.price_usd, h.full_timestamp) AS price_usd
FROM (/*gold_history_rows*/) h
JOIN (VALUES (1, 'Gold'), (2, 'Silver'), (3, 'Natural Gas'), (4, 'Crude Oil')) AS w(position, commodity_name)
  ON h.commodity_name = w.commodity_name
GROUP BY 1, 2
