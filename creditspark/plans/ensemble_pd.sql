-- Mean valid served score per request over its models.
WITH d AS (SELECT DISTINCT * FROM decision_log)
SELECT request_id, MIN(SK_ID_CURR) AS SK_ID_CURR, CAST(COUNT(DISTINCT model_key) AS INTEGER) AS n_models,
       AVG(pd_score) AS pd_ensemble
FROM d WHERE isfinite(pd_score) AND pd_score >= 0 AND pd_score <= 1 GROUP BY request_id
