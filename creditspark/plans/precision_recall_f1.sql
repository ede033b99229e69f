-- Precision, recall and F1 of default predictions at threshold 0.5.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
st AS (SELECT *, 5e-1 AS t FROM s),
c AS (SELECT model_key, CAST(SUM(CASE WHEN p < t AND y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
                CAST(SUM(CASE WHEN p >= t AND y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
                CAST(SUM(CASE WHEN p < t AND y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
                CAST(SUM(CASE WHEN p >= t AND y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp, ANY_VALUE(t) AS t
         FROM st GROUP BY model_key),
pr AS (SELECT model_key, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0e0 END AS pp,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0e0 END AS rr FROM c)
SELECT model_key, pp AS precision_at_threshold, rr AS recall_at_threshold,
       CASE WHEN pp + rr > 0 THEN 2 * pp * rr / (pp + rr) ELSE 0e0 END AS f1_at_threshold
FROM pr
