-- The four confusion cells at each model's cost-optimal threshold.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
g AS (SELECT i, CASE WHEN i = 98 THEN 0.99e0 ELSE 0.01e0 + i * (0.98e0 / 98) END AS t FROM range(99) r(i)),
cost AS (SELECT s.model_key, g.t, COUNT(*) AS n,
                  SUM(CASE WHEN s.p >= g.t AND s.y = 0 THEN 1 ELSE 0 END) AS fp,
                  SUM(CASE WHEN s.p < g.t AND s.y = 1 THEN 1 ELSE 0 END) AS fn
           FROM s CROSS JOIN g GROUP BY s.model_key, g.t),
opt AS (SELECT model_key, arg_min(t, (fp + 5 * fn, t)) AS t, MIN(fp + 5 * fn) * 1e0 AS cost, ANY_VALUE(n) AS n
        FROM cost GROUP BY model_key),
cells AS (SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT o.model_key, c.actual, c.predicted,
       CAST((SELECT COUNT(*) FROM s WHERE s.model_key = o.model_key AND s.y = c.actual
             AND (CASE WHEN s.p >= o.t THEN 1 ELSE 0 END) = c.predicted) AS BIGINT) AS count
FROM opt o CROSS JOIN cells c
