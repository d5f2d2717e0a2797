WITH d AS (SELECT DISTINCT ticker, bar_interval, bar_ts FROM price_bars),
n AS (SELECT ticker, count(*) FILTER (WHERE bar_interval = '1m') AS minute_bars,
             count(*) FILTER (WHERE bar_interval = '1d') AS daily_bars FROM d GROUP BY 1)
SELECT coalesce(c.ticker, n.ticker) AS ticker, c.commodity_name, c.ticker IS NOT NULL AS in_catalog,
  coalesce(n.minute_bars, 0) AS minute_bars, coalesce(n.daily_bars, 0) AS daily_bars
FROM commodity_catalog c FULL JOIN n ON c.ticker = n.ticker
