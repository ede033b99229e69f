-- Expected loss, approval rate and worst group disparate impact on 40 thresholds.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y,
         a.CODE_GENDER, a.NAME_FAMILY_STATUS, a.NAME_INCOME_TYPE, a.NAME_HOUSING_TYPE
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL
    AND d.model_key = 'champion'),
g AS (SELECT i, CASE WHEN i = 39 THEN 0.99e0 ELSE 0.01e0 + i * (0.98e0 / 39) END AS t FROM range(40) r(i)),
n AS (SELECT COUNT(*) AS n FROM s),
ov AS (SELECT g.t, COALESCE(SUM(s.p * 45e-2 * 1e0) FILTER (WHERE s.p < g.t), 0e0) AS el,
              COUNT(*) FILTER (WHERE s.p < g.t) / ANY_VALUE(n.n) AS rate
       FROM g CROSS JOIN s CROSS JOIN n GROUP BY g.t),
grp AS (SELECT 'CODE_GENDER' AS gc, CODE_GENDER AS gv, p FROM s UNION ALL
        SELECT 'NAME_FAMILY_STATUS', NAME_FAMILY_STATUS, p FROM s UNION ALL
        SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE, p FROM s UNION ALL
        SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE, p FROM s),
big AS (SELECT gc, gv FROM grp WHERE gv IS NOT NULL GROUP BY gc, gv HAVING COUNT(*) >= 100),
gr AS (SELECT g.t, grp.gc, grp.gv, COUNT(*) FILTER (WHERE grp.p < g.t) / COUNT(*) AS r
       FROM g CROSS JOIN grp JOIN big ON grp.gc = big.gc AND grp.gv = big.gv GROUP BY g.t, grp.gc, grp.gv),
w AS (SELECT gr.t, MIN(gr.r / GREATEST(ov.rate, 1e-6)) AS di FROM gr JOIN ov USING (t) GROUP BY gr.t)
SELECT ov.t AS threshold, ov.el AS expected_portfolio_loss, ov.rate AS overall_approval_rate,
       LEAST(1e0, COALESCE(w.di, 1e0)) AS min_disparate_impact
FROM ov LEFT JOIN w USING (t)
