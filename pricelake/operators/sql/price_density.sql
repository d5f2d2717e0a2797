WITH h AS (SELECT commodity_name, CAST(price_usd AS DOUBLE) AS p FROM (/*gold_history_rows*/)),
s AS (SELECT commodity_name, count(*) AS n, stddev_samp(p) AS sd, min(p) AS lo, max(p) AS hi FROM h GROUP BY 1
      HAVING count(*) >= 2 AND stddev_samp(p) > 0),
g AS (SELECT commodity_name, n, sd * pow(n, -0.2) AS bw, lo, hi, k,
        CASE WHEN k = 200 THEN hi ELSE lo + (k - 1) * ((hi - lo) / 199) END AS x
      FROM s, range(1, 201) t(k))
SELECT g.commodity_name, CAST(g.k AS INTEGER) AS point, g.x AS price,
  sum(exp(-(((g.x - h.p) / g.bw) * ((g.x - h.p) / g.bw)) / 2)) / (g.n * g.bw * sqrt(2 * pi())) * (g.n * (g.hi - g.lo) / 20) AS density
FROM g JOIN h ON g.commodity_name = h.commodity_name
GROUP BY g.commodity_name, g.k, g.x, g.n, g.bw, g.lo, g.hi
