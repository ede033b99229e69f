-- Cheapest feasible (approve, review) threshold pair, approval >= 0.35 and bad rate <= 0.12.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y,
         a.CODE_GENDER, a.NAME_FAMILY_STATUS, a.NAME_INCOME_TYPE, a.NAME_HOUSING_TYPE
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL
    AND d.model_key = 'champion'),
g AS (SELECT i, CASE WHEN i = 39 THEN 0.95e0 ELSE 0.01e0 + i * (0.94e0 / 39) END AS t FROM range(40) r(i)),
n AS (SELECT COUNT(*) AS n FROM s),
pr AS (SELECT a.t AS a, r.t AS r FROM g a JOIN g r ON a.i < r.i),
cnt AS (SELECT pr.a, pr.r,
          COUNT(*) FILTER (WHERE s.p < pr.a) AS na,
          COUNT(*) FILTER (WHERE s.p >= pr.a AND s.p < pr.r) AS nr,
          COALESCE(SUM(s.y) FILTER (WHERE s.p < pr.a), 0) AS bad_a,
          COALESCE(SUM(s.y) FILTER (WHERE s.p >= pr.a AND s.p < pr.r), 0) AS bad_r,
          COALESCE(SUM(s.p * 45e-2 * 1e0) FILTER (WHERE s.p < pr.a), 0) AS el_a,
          COALESCE(SUM(s.p * 45e-2 * 1e0) FILTER (WHERE s.p >= pr.a AND s.p < pr.r), 0) AS el_r
        FROM pr CROSS JOIN s GROUP BY pr.a, pr.r),
ev AS (SELECT a, r, na, nr, CAST(FLOOR(nr * 35e-2) AS BIGINT) AS k, bad_a, bad_r, el_a, el_r FROM cnt),
cand AS (SELECT a, r, na, nr,
           (na + k) / (SELECT n FROM n) AS approval,
           (bad_a + k * (CASE WHEN nr > 0 THEN bad_r / nr ELSE 0e0 END)) / (na + k) AS bad_rate,
           el_a + k * (CASE WHEN nr > 0 THEN el_r / nr ELSE 0e0 END) + nr * 2e-2 AS cost,
           nr * 2e-2 AS review_cost
         FROM ev WHERE na + k > 0)
SELECT a AS auto_approve_threshold, r AS manual_review_threshold, approval AS total_approval_rate,
       bad_rate AS portfolio_bad_rate, cost AS total_policy_cost, review_cost AS operational_review_cost,
       CAST(na AS BIGINT) AS auto_approved_count, CAST(nr AS BIGINT) AS manual_reviewed_count
FROM cand WHERE approval >= 35e-2 AND bad_rate <= 12e-2
ORDER BY cost, a, r LIMIT 1
