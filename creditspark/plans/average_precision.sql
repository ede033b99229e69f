-- Step sum over distinct scores of (recall gain) x precision.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
t AS (SELECT model_key, SUM(y) AS P FROM s GROUP BY model_key),
g AS (SELECT model_key, p, SUM(y) AS pos FROM s GROUP BY model_key, p),
c AS (SELECT g.model_key, g.pos,
             (SELECT SUM(y) FROM s WHERE s.model_key = g.model_key AND s.p >= g.p) AS tp,
             (SELECT COUNT(*) FROM s WHERE s.model_key = g.model_key AND s.p >= g.p) AS k
      FROM g)
SELECT t.model_key, CASE WHEN t.P > 0 THEN SUM(c.pos / t.P * c.tp / c.k) END AS average_precision
FROM t JOIN c USING (model_key) GROUP BY t.model_key, t.P
