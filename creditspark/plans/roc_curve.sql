-- ROC points at every distinct score plus the (0, 0) start.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
t AS (SELECT model_key, SUM(y) AS P, COUNT(*) - SUM(y) AS N FROM s GROUP BY model_key),
pts AS (SELECT DISTINCT model_key, p AS threshold FROM s)
SELECT pts.model_key, pts.threshold,
       CASE WHEN t.N > 0 THEN (SELECT COUNT(*) FROM s WHERE s.model_key = pts.model_key AND s.p >= pts.threshold AND s.y = 0) / t.N END AS fpr,
       CASE WHEN t.P > 0 THEN (SELECT COUNT(*) FROM s WHERE s.model_key = pts.model_key AND s.p >= pts.threshold AND s.y = 1) / t.P END AS tpr
FROM pts JOIN t USING (model_key)
UNION ALL
SELECT model_key, CAST(NULL AS DOUBLE), 0e0, 0e0 FROM t
