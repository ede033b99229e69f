-- Defaults captured by the top max(1, ceil(n / 10)) scores, ties to the smaller id.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_key ORDER BY p DESC, SK_ID_CURR) AS rn,
             COUNT(*) OVER (PARTITION BY model_key) AS n, SUM(y) OVER (PARTITION BY model_key) AS npos FROM s),
kk AS (SELECT model_key, n, npos, CAST(GREATEST(1, CEIL(1e-1 * n)) AS BIGINT) AS k,
             SUM(CASE WHEN rn <= GREATEST(1, CEIL(1e-1 * n)) THEN y ELSE 0 END) AS top_pos
      FROM r GROUP BY model_key, n, npos)
SELECT model_key, k AS top_n,
       CASE WHEN npos > 0 THEN top_pos / npos ELSE 0e0 END AS top_decile_capture_rate,
       CASE WHEN npos > 0 THEN (top_pos / k) / (npos / n) ELSE 0e0 END AS top_decile_lift
FROM kk
