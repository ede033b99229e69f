-- Single-threshold approval policies on the champion's scores (approved when p < t).
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y,
         a.CODE_GENDER, a.NAME_FAMILY_STATUS, a.NAME_INCOME_TYPE, a.NAME_HOUSING_TYPE
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL
    AND d.model_key = 'champion'),
g AS (SELECT i, CASE WHEN i = 98 THEN 0.99e0 ELSE 0.01e0 + i * (0.98e0 / 98) END AS t FROM range(99) r(i)),
n AS (SELECT COUNT(*) AS n FROM s)
SELECT g.t AS threshold, COUNT(*) / ANY_VALUE(n.n) AS approval_rate, AVG(s.y) AS bad_rate,
       SUM(s.p * 45e-2 * 1e0) AS expected_portfolio_loss, SUM(s.y * 45e-2 * 1e0) AS actual_portfolio_loss
FROM g JOIN s ON s.p < g.t CROSS JOIN n
GROUP BY g.t
