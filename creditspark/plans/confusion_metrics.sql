-- Confusion counts and rates at threshold 0.5.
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
         FROM st GROUP BY model_key)
SELECT model_key, t AS threshold, tn, fp, fn, tp,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0e0 END AS specificity,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0e0 END AS false_positive_rate,
       CASE WHEN fn + tp > 0 THEN fn / (fn + tp) ELSE 0e0 END AS false_negative_rate,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0e0 END AS npv,
       (tn + fn) / (tn + fp + fn + tp) AS approval_rate,
       1 - (tn + fn) / (tn + fp + fn + tp) AS rejection_rate,
       CASE WHEN fn + tn > 0 THEN fn / (fn + tn) ELSE 0e0 END AS bad_rate_approved,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0e0 END AS default_capture_rate,
       ((CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0e0 END) + (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0e0 END)) / 2 AS balanced_accuracy
FROM c
