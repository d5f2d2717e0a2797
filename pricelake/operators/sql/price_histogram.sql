WITH h AS (SELECT commodity_name, CAST(price_usd AS DOUBLE) AS p FROM (/*gold_history_rows*/)),
r AS (SELECT commodity_name,
        CASE WHEN min(p) = max(p) THEN min(p) - 0.5 ELSE min(p) END AS lo,
        CASE WHEN min(p) = max(p) THEN max(p) + 0.5 ELSE max(p) END AS hi
      FROM h GROUP BY 1),
bins AS (SELECT commodity_name, lo, hi, (hi - lo) / 20 AS w, b AS bin FROM r, range(1, 21) t(b))
SELECT bins.commodity_name, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS bin_start,
  CASE WHEN bin = 20 THEN hi ELSE lo + bin * w END AS bin_end,
  (SELECT count(*) FROM h WHERE h.commodity_name = bins.commodity_name
     AND h.p >= lo + (bin - 1) * w AND (h.p < lo + bin * w OR (bin = 20 AND h.p <= hi))) AS count
FROM bins
