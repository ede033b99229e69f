-- Mean binary cross-entropy with probabilities clipped to [2^-52, 1 - 2^-52].
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
q AS (SELECT model_key, y, LEAST(GREATEST(p, pow(2e0, -52)), 1e0 - pow(2e0, -52)) AS q FROM s)
SELECT model_key, AVG(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss FROM q GROUP BY model_key
