SELECT b.ticker, commodity_name, candle_width, date_trunc(candle_width, bar_ts) AS candle_start,
  arg_min(open, bar_ts) AS open, coalesce(max(high), arg_max(close, bar_ts)) AS high,
  coalesce(min(low), arg_max(close, bar_ts)) AS low, arg_max(close, bar_ts) AS close, sum(volume) AS volume, count(*) AS bars
FROM (SELECT DISTINCT ticker, bar_interval, bar_ts, volume, CASE WHEN NOT isnan(open) THEN open END AS open,
        CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low,
        CASE WHEN NOT isnan(close) THEN close END AS close FROM price_bars) b
JOIN (VALUES ('1m', 'hour'), ('1d', 'week'), ('1d', 'month')) w(bar_interval, candle_width) USING (bar_interval)
JOIN commodity_catalog c ON c.ticker = b.ticker
GROUP BY 1, 2, 3, 4 HAVING count(close) > 0
