-- Expected and actual loss of rows approved at p < 0.15 under LGD 0.35, 0.45 and 0.60.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y,
         a.CODE_GENDER, a.NAME_FAMILY_STATUS, a.NAME_INCOME_TYPE, a.NAME_HOUSING_TYPE
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL
    AND d.model_key = 'champion'),
l AS (SELECT * FROM (VALUES (35e-2), (45e-2), (60e-2)) v(lgd)),
a AS (SELECT * FROM s WHERE p < 15e-2),
r AS (SELECT l.lgd, COUNT(a.p) AS cnt, SUM(a.p * l.lgd * 1e0) AS el, SUM(a.y * l.lgd * 1e0) AS al
      FROM l CROSS JOIN a GROUP BY l.lgd)
SELECT lgd AS lgd_assumption, 1e0 AS ead_assumption, 15e-2 AS policy_threshold, CAST(cnt AS BIGINT) AS approved_count,
       el AS expected_portfolio_loss, al AS actual_portfolio_loss,
       el - (SELECT SUM(p * 45e-2 * 1e0) FROM a) AS el_variance_vs_lgd_0_45_base
FROM r WHERE cnt > 0
