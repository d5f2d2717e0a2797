SELECT DISTINCT "timestamp" AS full_timestamp,
  CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month,
  CAST(day("timestamp") AS INTEGER) AS day, CAST(hour("timestamp") AS INTEGER) AS hour,
  CAST(minute("timestamp") AS INTEGER) AS minute
FROM (/*silver_cleaned*/)
WHERE "timestamp" NOT IN (SELECT full_timestamp FROM dim_time)
