SELECT DISTINCT s.commodity_name, coalesce(g.commodity_group, 'Other') AS commodity_group
FROM (/*silver_cleaned*/) s
LEFT JOIN (SELECT commodity_name, max(commodity_group) AS commodity_group FROM commodity_catalog GROUP BY 1) g
  ON s.commodity_name = g.commodity_name
