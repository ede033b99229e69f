-- PSI of the champion's scores: decisions from 2025-07-01 UTC against the earlier ones.
WITH d AS (SELECT DISTINCT * FROM decision_log),
v AS (SELECT 1 AS g, pd_score AS x, CASE WHEN decided_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'r' ELSE 'c' END AS side
      FROM d WHERE model_key = 'champion' AND isfinite(pd_score) AND pd_score >= 0 AND pd_score <= 1),
q AS (SELECT g, list_sort(list_distinct(quantile_cont(x, [0e0, 1e-1, 2e-1, 3e-1, 4e-1, 5e-1, 6e-1, 7e-1, 8e-1, 9e-1, 1e0]))) AS qd,
             MIN(x) AS lo, CASE WHEN MAX(x) = MIN(x) THEN MIN(x) + 1e-6 ELSE MAX(x) END AS hi2
      FROM v WHERE side = 'r' GROUP BY g),
e AS (SELECT g, CASE WHEN len(qd) >= 3 THEN qd
                 ELSE list_transform(range(11), lambda k: CASE WHEN k = 10 THEN hi2 ELSE lo + k * ((hi2 - lo) / 10) END) END AS raw FROM q),
ed AS (SELECT g, raw[2:len(raw) - 1] AS inner_edges FROM e),
b AS (SELECT v.g, v.side, len(list_filter(ed.inner_edges, lambda z: z <= v.x)) AS j FROM v JOIN ed USING (g)),
sh AS (SELECT b.g, b.j,
             GREATEST(COUNT(*) FILTER (WHERE b.side = 'r') / GREATEST((SELECT COUNT(*) FROM v v2 WHERE v2.g = b.g AND v2.side = 'r'), 1), 1e-6) AS r,
             GREATEST(COUNT(*) FILTER (WHERE b.side = 'c') / GREATEST((SELECT COUNT(*) FROM v v2 WHERE v2.g = b.g AND v2.side = 'c'), 1), 1e-6) AS c
      FROM b GROUP BY b.g, b.j)
SELECT CAST((SELECT COUNT(*) FROM v WHERE side = 'r') AS BIGINT) AS reference_rows,
       CAST((SELECT COUNT(*) FROM v WHERE side = 'c') AS BIGINT) AS current_rows,
       SUM((c - r) * ln(c / r)) AS psi
FROM sh
