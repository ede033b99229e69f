-- Largest TPR - FPR over distinct thresholds (highest threshold among ties).
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
t AS (SELECT model_key, SUM(y) AS P, COUNT(*) - SUM(y) AS N FROM s GROUP BY model_key),
pts AS (SELECT DISTINCT model_key, p AS threshold FROM s),
k AS (SELECT pts.model_key, pts.threshold,
             (SELECT SUM(y) FROM s WHERE s.model_key = pts.model_key AND s.p >= pts.threshold) / t.P
             - (SELECT SUM(1 - y) FROM s WHERE s.model_key = pts.model_key AND s.p >= pts.threshold) / t.N AS ks
      FROM pts JOIN t USING (model_key) WHERE t.P > 0 AND t.N > 0),
best AS (SELECT model_key, MAX(ks) AS mx FROM k GROUP BY model_key)
SELECT t.model_key, GREATEST(b.mx, 0e0) AS ks_statistic,
       (SELECT MAX(threshold) FROM k WHERE k.model_key = t.model_key AND k.ks = b.mx) AS ks_threshold
FROM t LEFT JOIN best b USING (model_key)
