-- Mean squared error of probability against outcome.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL)
SELECT model_key, AVG((p - y) * (p - y)) AS brier_score FROM s GROUP BY model_key
