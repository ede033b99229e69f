-- Out-of-time flag: time at or above the 0.85 quantile (linear interpolation), if 1,000+ times exist.
WITH v AS (SELECT DAYS_ID_PUBLISH * 1e0 AS t FROM application_train WHERE DAYS_ID_PUBLISH IS NOT NULL),
q AS (SELECT COUNT(*) AS m, quantile_cont(t, 85e-2) AS q FROM v)
SELECT a.SK_ID_CURR, COALESCE(q.m >= 1000 AND a.DAYS_ID_PUBLISH >= q.q, false) AS is_oot
FROM application_train a CROSS JOIN q
