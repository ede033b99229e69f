-- TPR - FPR at every distinct score with the peak marked.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
t AS (SELECT model_key, SUM(y) AS P, COUNT(*) - SUM(y) AS N FROM s GROUP BY model_key),
pts AS (SELECT DISTINCT model_key, p AS threshold FROM s),
k AS (SELECT pts.model_key, pts.threshold,
             (SELECT SUM(y) FROM s WHERE s.model_key = pts.model_key AND s.p >= pts.threshold) / t.P AS tpr,
             (SELECT SUM(1 - y) FROM s WHERE s.model_key = pts.model_key AND s.p >= pts.threshold) / t.N AS fpr
      FROM pts JOIN t USING (model_key) WHERE t.P > 0 AND t.N > 0),
kk AS (SELECT *, tpr - fpr AS ks FROM k),
pk AS (SELECT model_key, arg_max(threshold, (ks, threshold)) AS pt FROM kk GROUP BY model_key)
SELECT kk.model_key, kk.threshold, kk.tpr, kk.fpr, kk.ks, kk.threshold = pk.pt AS is_peak
FROM kk JOIN pk USING (model_key)
