SELECT row_number() OVER (ORDER BY duplicate_rows DESC, commodity_name, "timestamp") AS position,
  commodity_name, "timestamp", duplicate_rows
FROM (SELECT commodity_name, "timestamp", count(*) AS duplicate_rows
      FROM (/*silver_cleaned*/) GROUP BY 1, 2 HAVING count(*) > 1)
ORDER BY position LIMIT 25
