-- Fairness and error rates per model, group column and value (1,000+ rows) at the cost-optimal threshold.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y,
         a.CODE_GENDER, a.NAME_FAMILY_STATUS, a.NAME_INCOME_TYPE, a.NAME_HOUSING_TYPE
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
g AS (SELECT i, CASE WHEN i = 98 THEN 0.99e0 ELSE 0.01e0 + i * (0.98e0 / 98) END AS t FROM range(99) r(i)),
cost AS (SELECT s.model_key, g.t, SUM(CASE WHEN s.p >= g.t AND s.y = 0 THEN 1 ELSE 0 END)
                + 5 * SUM(CASE WHEN s.p < g.t AND s.y = 1 THEN 1 ELSE 0 END) AS c
         FROM s CROSS JOIN g GROUP BY s.model_key, g.t),
opt AS (SELECT model_key, arg_min(t, (c, t)) AS t FROM cost GROUP BY model_key),
st AS (SELECT s.*, (s.p >= opt.t) AS pred FROM s JOIN opt USING (model_key)),
ov AS (SELECT model_key,
              COUNT(*) FILTER (WHERE NOT pred) / COUNT(*) AS oa,
              CASE WHEN COUNT(*) FILTER (WHERE y = 0) > 0 THEN COUNT(*) FILTER (WHERE pred AND y = 0) / COUNT(*) FILTER (WHERE y = 0) ELSE 0e0 END AS ofpr,
              CASE WHEN COUNT(*) FILTER (WHERE y = 1) > 0 THEN COUNT(*) FILTER (WHERE NOT pred AND y = 1) / COUNT(*) FILTER (WHERE y = 1) ELSE 0e0 END AS ofnr
       FROM st GROUP BY model_key),
l AS (SELECT model_key, p, y, pred, 'CODE_GENDER' AS gc, COALESCE(CODE_GENDER, 'nan') AS gv FROM st UNION ALL
      SELECT model_key, p, y, pred, 'NAME_FAMILY_STATUS', COALESCE(NAME_FAMILY_STATUS, 'nan') FROM st UNION ALL
      SELECT model_key, p, y, pred, 'NAME_INCOME_TYPE', COALESCE(NAME_INCOME_TYPE, 'nan') FROM st UNION ALL
      SELECT model_key, p, y, pred, 'NAME_HOUSING_TYPE', COALESCE(NAME_HOUSING_TYPE, 'nan') FROM st),
seg AS (SELECT model_key, gc, gv, COUNT(*) AS n, AVG(y) AS dr, AVG(p) AS mp,
               COUNT(*) FILTER (WHERE NOT pred) / COUNT(*) AS ar,
               CASE WHEN COUNT(*) FILTER (WHERE NOT pred) > 0 THEN COUNT(*) FILTER (WHERE NOT pred AND y = 1) / COUNT(*) FILTER (WHERE NOT pred) ELSE 0e0 END AS bra,
               CASE WHEN COUNT(*) FILTER (WHERE y = 0) > 0 THEN COUNT(*) FILTER (WHERE pred AND y = 0) / COUNT(*) FILTER (WHERE y = 0) ELSE 0e0 END AS fpr,
               CASE WHEN COUNT(*) FILTER (WHERE y = 1) > 0 THEN COUNT(*) FILTER (WHERE NOT pred AND y = 1) / COUNT(*) FILTER (WHERE y = 1) ELSE 0e0 END AS fnr
        FROM l GROUP BY model_key, gc, gv HAVING COUNT(*) >= 1000)
SELECT seg.model_key, gc AS group_column, gv AS group_value, CAST(n AS BIGINT) AS segment_count, dr AS segment_default_rate,
       ar / GREATEST(oa, 1e-6) AS disparate_impact_ratio, fpr - ofpr AS fpr_parity_gap, fnr - ofnr AS fnr_parity_gap,
       abs(mp - dr) AS calibration_error, ar AS approval_rate, bra AS bad_rate_approved,
       fpr AS false_positive_rate, fnr AS false_negative_rate
FROM seg JOIN ov USING (model_key)
