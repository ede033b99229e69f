-- Share of (positive, negative) pairs ranked correctly, ties counting half.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL)
SELECT m.model_key, m.n, m.positives, m.negatives,
       CASE WHEN m.positives > 0 AND m.negatives > 0 THEN
         (SELECT SUM(CASE WHEN a.p > b.p THEN 1e0 WHEN a.p = b.p THEN 5e-1 ELSE 0e0 END)
          FROM s a JOIN s b ON a.model_key = b.model_key
          WHERE a.model_key = m.model_key AND a.y = 1 AND b.y = 0) / (m.positives * m.negatives)
       END AS roc_auc
FROM (SELECT model_key, CAST(COUNT(*) AS BIGINT) AS n, CAST(SUM(y) AS BIGINT) AS positives,
             CAST(COUNT(*) - SUM(y) AS BIGINT) AS negatives FROM s GROUP BY model_key) m
