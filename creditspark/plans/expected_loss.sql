-- Expected loss per served decision with the applicant's credit amount as exposure.
WITH d AS (SELECT DISTINCT * FROM decision_log)
SELECT d.request_id, d.model_key, d.pd_score, a.AMT_CREDIT * 1e0 AS ead, d.pd_score * 45e-2 * a.AMT_CREDIT AS expected_loss
FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1
