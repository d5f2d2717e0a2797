SELECT l.commodity_name, coalesce(g.commodity_group, 'Other') AS commodity_group, l.full_timestamp, l.price_usd,
  row_number() OVER (PARTITION BY coalesce(g.commodity_group, 'Other') ORDER BY l.price_usd DESC, l.commodity_name) AS group_rank
FROM (SELECT commodity_name, max(full_timestamp) AS full_timestamp, arg_max(price_usd, full_timestamp) AS price_usd
      FROM (/*gold_history_rows*/) GROUP BY commodity_name) l
LEFT JOIN (SELECT commodity_name, max(commodity_group) AS commodity_group FROM commodity_catalog GROUP BY 1) g
  ON l.commodity_name = g.commodity_name
