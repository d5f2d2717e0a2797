-- One row per (ticker, interval, bar time) with NaN prices as null.
SELECT ticker, bar_interval, bar_ts, max(CASE WHEN isnan(high) THEN NULL ELSE high END) AS high, max(CASE WHEN isnan(low) THEN NULL ELSE low END) AS low, max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close
FROM price_bars GROUP BY 1, 2, 3
