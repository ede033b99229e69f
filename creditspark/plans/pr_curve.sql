-- Precision and recall at every distinct score plus the (recall 0, precision 1) end.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
t AS (SELECT model_key, SUM(y) AS P FROM s GROUP BY model_key),
pts AS (SELECT DISTINCT model_key, p AS threshold FROM s),
c AS (SELECT pts.model_key, pts.threshold,
             (SELECT SUM(y) FROM s WHERE s.model_key = pts.model_key AND s.p >= pts.threshold) AS tp,
             (SELECT COUNT(*) FROM s WHERE s.model_key = pts.model_key AND s.p >= pts.threshold) AS k
      FROM pts)
SELECT c.model_key, c.threshold, c.tp / c.k AS precision, CASE WHEN t.P > 0 THEN c.tp / t.P END AS recall
FROM c JOIN t USING (model_key)
UNION ALL
SELECT model_key, CAST(NULL AS DOUBLE), 1e0, 0e0 FROM t
