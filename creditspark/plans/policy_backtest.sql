-- For each month but the first: the cheapest feasible pair on all earlier months, and its rates in the month.
WITH s AS (
  SELECT strftime(d.decided_at::TIMESTAMP, '%Y-%m') AS month, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM (SELECT DISTINCT request_id, model_key, SK_ID_CURR, decided_at, pd_score FROM decision_log) d
  JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL AND d.model_key = 'champion'),
months AS (SELECT month, COUNT(*) AS n FROM s GROUP BY month),
g AS (SELECT i, CASE WHEN i = 39 THEN 0.95e0 ELSE 0.01e0 + i * (0.94e0 / 39) END AS t FROM range(40) r(i)),
below AS (SELECT m.month, s.month = m.month AS own, g.i, g.t, COUNT(*) FILTER (WHERE s.p < g.t) AS n,
                 COALESCE(SUM(s.y) FILTER (WHERE s.p < g.t), 0) AS bad,
                 COALESCE(SUM(s.p * 45e-2) FILTER (WHERE s.p < g.t), 0) AS el, COUNT(*) AS total
          FROM months m JOIN s ON s.month <= m.month CROSS JOIN g GROUP BY ALL),
pairs AS (SELECT a.month, a.own, a.t AS a, r.t AS r, a.total, a.n AS na, r.n - a.n AS nr, FLOOR((r.n - a.n) * 35e-2) AS k,
                 a.bad AS bad_a, r.bad - a.bad AS bad_r, a.el AS el_a, r.el - a.el AS el_r
          FROM below a JOIN below r ON a.month = r.month AND a.own = r.own AND a.i < r.i),
rated AS (SELECT *, (na + k) / total AS approval,
                 CASE WHEN na + k > 0 THEN (bad_a + CASE WHEN nr > 0 THEN k * bad_r / nr ELSE 0 END) / (na + k) END AS bad_rate,
                 el_a + CASE WHEN nr > 0 THEN k * el_r / nr ELSE 0 END + nr * 2e-2 AS cost FROM pairs),
chosen AS (SELECT * FROM rated WHERE NOT own AND approval >= 35e-2 AND bad_rate <= 12e-2
           QUALIFY ROW_NUMBER() OVER (PARTITION BY month ORDER BY ROUND(cost, 9), a, r) = 1)
SELECT m.month, c.a AS auto_approve_threshold, c.r AS manual_review_threshold, m.n AS applicant_count,
       o.approval AS approval_rate, o.bad_rate,
       CASE WHEN o.approval IS NOT NULL THEN o.approval >= 35e-2 AND COALESCE(o.bad_rate <= 12e-2, FALSE) END AS within_limits
FROM months m LEFT JOIN chosen c ON m.month = c.month
LEFT JOIN rated o ON o.month = c.month AND o.own AND o.a = c.a AND o.r = c.r
WHERE m.month > (SELECT MIN(month) FROM months)
