-- False positives, false negatives and cost 1 x FP + 5 x FN on 99 thresholds.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
g AS (SELECT i, CASE WHEN i = 98 THEN 0.99e0 ELSE 0.01e0 + i * (0.98e0 / 98) END AS t FROM range(99) r(i))
SELECT s.model_key, g.t AS threshold,
       CAST(SUM(CASE WHEN s.p >= g.t AND s.y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS false_positives,
       CAST(SUM(CASE WHEN s.p < g.t AND s.y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS false_negatives,
       SUM(CASE WHEN s.p >= g.t AND s.y = 0 THEN 1e0 ELSE 0e0 END)
         + 5 * SUM(CASE WHEN s.p < g.t AND s.y = 1 THEN 1e0 ELSE 0e0 END) AS business_cost
FROM s CROSS JOIN g GROUP BY s.model_key, g.t
