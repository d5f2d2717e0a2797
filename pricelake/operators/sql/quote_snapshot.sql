WITH lb AS (
  SELECT * FROM (/*bars_ingest*/) WHERE ticker IN (SELECT ticker FROM commodity_catalog)
),
per AS (
  SELECT ticker, bar_interval, count(*) AS bars, max(high) AS high, min(low) AS low,
    list(close ORDER BY bar_ts) FILTER (WHERE close IS NOT NULL) AS closes,
    list(bar_ts ORDER BY bar_ts) FILTER (WHERE close IS NOT NULL) AS close_times
  FROM lb GROUP BY 1, 2
),
q AS (
  SELECT coalesce(m.ticker, d.ticker) AS ticker,
    CASE WHEN m.ticker IS NOT NULL THEN m.closes ELSE d.closes END AS c_closes,
    CASE WHEN m.ticker IS NOT NULL THEN m.close_times ELSE d.close_times END AS c_times,
    CASE WHEN m.ticker IS NOT NULL THEN m.high ELSE d.high END AS c_high,
    CASE WHEN m.ticker IS NOT NULL THEN m.low ELSE d.low END AS c_low,
    d.closes AS d_closes
  FROM (SELECT * FROM per WHERE bar_interval = '1m') m
  FULL JOIN (SELECT * FROM per WHERE bar_interval = '1d') d ON m.ticker = d.ticker
),
v AS (
  SELECT ticker, c_closes[-1] AS price, c_times[-1] AS price_ts, c_high, c_low,
    CASE WHEN len(coalesce(d_closes, [])) >= 2 THEN d_closes[-2]
         WHEN len(coalesce(d_closes, [])) = 1 AND len(coalesce(c_closes, [])) >= 2 THEN c_closes[-2] END AS prev
  FROM q WHERE len(coalesce(c_closes, [])) > 0
)
SELECT c.commodity_name, coalesce(c.commodity_group, 'Other') AS commodity_group,
  round(v.price, 4) AS price_usd, round(coalesce(v.c_high, v.price), 4) AS today_high,
  round(coalesce(v.c_low, v.price), 4) AS today_low, '2026-12-01' AS date, '00:00:00' AS time,
  round(CASE WHEN v.prev IS NULL OR v.prev = 0 THEN 0 ELSE (v.price - v.prev) / v.prev * 100 END, 4) AS price_change_pct,
  strftime(v.price_ts, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS "timestamp", 'market-bars' AS source
FROM v JOIN commodity_catalog c ON v.ticker = c.ticker
