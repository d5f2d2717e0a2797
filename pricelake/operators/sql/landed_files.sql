SELECT file_name, max(batch_id) AS batch_id, count(*) AS rows_count,
  count(DISTINCT landed_at) AS landings, min(landed_at) AS first_landed_at,
  regexp_full_match(file_name, 'bronze_prices_.*\.csv') AS matches_pattern,
  CAST(epoch(min(landed_at)) - epoch(strptime(max(batch_id), '%Y%m%d_%H%M%S')) AS BIGINT) AS landing_delay_seconds
FROM bronze_prices GROUP BY file_name
