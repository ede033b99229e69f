-- Monthly volume, mean score and PSI against each model's first month.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (SELECT model_key, strftime(decided_at AT TIME ZONE 'UTC', '%Y-%m') AS month, pd_score AS x
      FROM d WHERE isfinite(pd_score) AND pd_score >= 0 AND pd_score <= 1),
f AS (SELECT model_key, MIN(month) AS month FROM s GROUP BY model_key),
rf AS (SELECT s.model_key, s.x FROM s JOIN f USING (model_key, month)),
q AS (SELECT model_key, list_sort(list_distinct(quantile_cont(x, [0e0, 1e-1, 2e-1, 3e-1, 4e-1, 5e-1, 6e-1, 7e-1, 8e-1, 9e-1, 1e0]))) AS qd,
             MIN(x) AS lo, CASE WHEN MAX(x) = MIN(x) THEN MIN(x) + 1e-6 ELSE MAX(x) END AS hi2
      FROM rf GROUP BY model_key),
e AS (SELECT model_key, CASE WHEN len(qd) >= 3 THEN qd
                 ELSE list_transform(range(11), lambda k: CASE WHEN k = 10 THEN hi2 ELSE lo + k * ((hi2 - lo) / 10) END) END AS raw FROM q),
ed AS (SELECT model_key, raw[2:len(raw) - 1] AS inner_edges FROM e),
months AS (SELECT DISTINCT model_key, month FROM s),
v AS (SELECT m.model_key, m.month, rf.x, 'r' AS side FROM months m JOIN rf USING (model_key)
      UNION ALL SELECT model_key, month, x, 'c' FROM s),
b AS (SELECT v.model_key, v.month, v.side, len(list_filter(ed.inner_edges, lambda z: z <= v.x)) AS j
      FROM v JOIN ed USING (model_key)),
tot AS (SELECT model_key, month, COUNT(*) FILTER (WHERE side = 'r') AS nr, COUNT(*) FILTER (WHERE side = 'c') AS nc
        FROM v GROUP BY model_key, month),
sh AS (SELECT b.model_key, b.month,
             GREATEST(COUNT(*) FILTER (WHERE b.side = 'r') / GREATEST(ANY_VALUE(tot.nr), 1), 1e-6) AS r,
             GREATEST(COUNT(*) FILTER (WHERE b.side = 'c') / GREATEST(ANY_VALUE(tot.nc), 1), 1e-6) AS c
       FROM b JOIN tot USING (model_key, month) GROUP BY b.model_key, b.month, b.j),
p AS (SELECT model_key, month, SUM((c - r) * ln(c / r)) AS psi FROM sh GROUP BY model_key, month)
SELECT s.model_key, s.month, CAST(COUNT(*) AS BIGINT) AS n, AVG(s.x) AS mean_pd, ANY_VALUE(p.psi) AS psi
FROM s JOIN p USING (model_key, month) GROUP BY s.model_key, s.month
