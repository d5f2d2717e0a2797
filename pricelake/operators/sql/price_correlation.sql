WITH p AS (SELECT commodity_name AS c, full_timestamp AS t, avg(CAST(price_usd AS DOUBLE)) AS x
           FROM (/*gold_history_rows*/) GROUP BY 1, 2),
names AS (SELECT DISTINCT c FROM p),
pairs AS (SELECT a.c AS ca, b.c AS cb, count(*) AS n,
            CASE WHEN count(*) >= 2 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
          FROM p a JOIN p b ON a.t = b.t GROUP BY 1, 2)
SELECT na.c AS commodity_a, nb.c AS commodity_b, coalesce(pairs.n, 0) AS n_shared, pairs.r AS corr
FROM names na CROSS JOIN names nb LEFT JOIN pairs ON pairs.ca = na.c AND pairs.cb = nb.c
