-- Expected calibration error over ten equal-width bins with edges k * 0.1.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
e AS (SELECT k, k * 1e-1 AS lo, (k + 1) * 1e-1 AS hi FROM range(10) r(k)),
b AS (SELECT s.model_key, e.k, COUNT(*) AS cnt, AVG(s.p) AS mp, AVG(s.y) AS my
      FROM s JOIN e ON s.p >= e.lo AND (s.p < e.hi OR (e.k = 9 AND s.p <= e.hi))
      GROUP BY s.model_key, e.k),
n AS (SELECT model_key, COUNT(*) AS n FROM s GROUP BY model_key)
SELECT n.model_key, COALESCE(SUM(b.cnt / n.n * abs(b.mp - b.my)), 0e0) AS ece
FROM n LEFT JOIN b USING (model_key) GROUP BY n.model_key
