WITH b AS (SELECT * FROM (/*distinct_bars*/) WHERE bar_ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'),
d AS (SELECT DISTINCT ticker, bar_interval, CAST(bar_ts AS DATE) AS bar_date FROM b),
k AS (SELECT *, row_number() OVER (PARTITION BY ticker, bar_interval ORDER BY bar_date DESC) AS rn FROM d)
SELECT b.ticker, b.bar_interval, b.bar_ts, b.high, b.low, b.close
FROM b JOIN k ON b.ticker = k.ticker AND b.bar_interval = k.bar_interval AND CAST(b.bar_ts AS DATE) = k.bar_date
WHERE (b.bar_interval = '1m' AND k.rn <= 1) OR (b.bar_interval = '1d' AND k.rn <= 5)
