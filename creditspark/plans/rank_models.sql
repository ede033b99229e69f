-- Models ranked by ROC AUC, then average precision; full ties put the baseline first.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
auc AS (SELECT model_key,
          CASE WHEN SUM(y) > 0 AND SUM(1 - y) > 0 THEN
            (SELECT SUM(CASE WHEN a.p > b.p THEN 1e0 WHEN a.p = b.p THEN 5e-1 ELSE 0e0 END)
             FROM s a JOIN s b ON a.model_key = b.model_key WHERE a.model_key = m.model_key AND a.y = 1 AND b.y = 0)
            / (SUM(y) * SUM(1 - y)) END AS roc_auc
        FROM s m GROUP BY model_key),
tt AS (SELECT model_key, SUM(y) AS npos FROM s GROUP BY model_key),
g AS (SELECT model_key, p, SUM(y) AS pos FROM s GROUP BY model_key, p),
c AS (SELECT g.model_key, g.pos,
             (SELECT SUM(y) FROM s WHERE s.model_key = g.model_key AND s.p >= g.p) AS tp,
             (SELECT COUNT(*) FROM s WHERE s.model_key = g.model_key AND s.p >= g.p) AS k FROM g),
ap AS (SELECT tt.model_key, CASE WHEN tt.npos > 0 THEN SUM(c.pos / tt.npos * c.tp / c.k) END AS average_precision
       FROM tt JOIN c USING (model_key) GROUP BY tt.model_key, tt.npos),
m AS (SELECT * FROM auc JOIN ap USING (model_key))
SELECT model_key, roc_auc, average_precision,
       CAST(ROW_NUMBER() OVER (ORDER BY roc_auc DESC NULLS LAST, average_precision DESC NULLS LAST,
                               (model_key <> 'baseline'), model_key) AS INTEGER) AS rank
FROM m
