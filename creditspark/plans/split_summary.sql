-- Whether the out-of-time split is kept and the sizes of both sides.
WITH v AS (SELECT DAYS_ID_PUBLISH * 1e0 AS t FROM application_train WHERE DAYS_ID_PUBLISH IS NOT NULL),
q AS (SELECT COUNT(*) AS m, quantile_cont(t, 85e-2) AS q FROM v),
f AS (SELECT a.TARGET, COALESCE(q.m >= 1000 AND a.DAYS_ID_PUBLISH >= q.q, false) AS o FROM application_train a CROSS JOIN q),
s AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE o) AS oot,
             COUNT(*) FILTER (WHERE o AND TARGET = 0) AS o0, COUNT(*) FILTER (WHERE o AND TARGET = 1) AS o1,
             COUNT(*) FILTER (WHERE NOT o AND TARGET = 0) AS d0, COUNT(*) FILTER (WHERE NOT o AND TARGET = 1) AS d1 FROM f),
k AS (SELECT *, oot > 0 AND o0 > 0 AND o1 > 0 AND d0 > 0 AND d1 > 0 AS kept FROM s)
SELECT kept AS oot_enabled, 'DAYS_ID_PUBLISH' AS oot_time_column, 15e-2 AS oot_fraction_requested,
       CAST(CASE WHEN kept THEN oot ELSE 0 END AS BIGINT) AS oot_rows,
       CASE WHEN kept THEN oot / n END AS oot_fraction_effective,
       CAST(CASE WHEN kept THEN n - oot ELSE n END AS BIGINT) AS development_rows
FROM k
