-- Observed default rate against mean PD in quantile bins (l, r], lowest edge included; equal edges merged.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
q AS (SELECT model_key, list_sort(list_distinct(quantile_cont(p, [0e0, 1e-1, 2e-1, 3e-1, 4e-1, 5e-1, 6e-1, 7e-1, 8e-1, 9e-1, 1e0]))) AS e
      FROM s GROUP BY model_key),
b AS (SELECT s.*, CASE WHEN len(q.e) < 2 THEN 'nan'
                       ELSE CAST(len(list_filter(q.e[2:len(q.e) - 1], lambda z: z < s.p)) AS VARCHAR) END AS bin
      FROM s JOIN q USING (model_key))
SELECT model_key, bin, CAST(COUNT(*) AS BIGINT) AS count, AVG(p) AS mean_predicted, AVG(y) AS observed_rate,
       MIN(p) AS min_predicted, MAX(p) AS max_predicted
FROM b GROUP BY model_key, bin
