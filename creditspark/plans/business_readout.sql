-- Winner (best ROC AUC, then average precision, baseline first on full ties) against the baseline.
WITH d AS (SELECT DISTINCT * FROM decision_log),
s AS (
  SELECT d.model_key, d.request_id, d.SK_ID_CURR, d.pd_score AS p, CAST(a.TARGET AS INTEGER) AS y
  FROM d JOIN application_train a ON d.SK_ID_CURR = a.SK_ID_CURR
  WHERE isfinite(d.pd_score) AND d.pd_score >= 0 AND d.pd_score <= 1 AND a.TARGET IS NOT NULL),
auc AS (SELECT m.model_key,
          CASE WHEN SUM(m.y) > 0 AND SUM(1 - m.y) > 0 THEN
            (SELECT SUM(CASE WHEN a.p > b.p THEN 1e0 WHEN a.p = b.p THEN 5e-1 ELSE 0e0 END)
             FROM s a JOIN s b ON a.model_key = b.model_key WHERE a.model_key = m.model_key AND a.y = 1 AND b.y = 0)
            / (SUM(m.y) * SUM(1 - m.y)) END AS roc_auc
        FROM s m GROUP BY m.model_key),
tt AS (SELECT model_key, SUM(y) AS npos, COUNT(*) - SUM(y) AS nneg, COUNT(*) AS n FROM s GROUP BY model_key),
gp AS (SELECT model_key, p, SUM(y) AS pos FROM s GROUP BY model_key, p),
cu AS (SELECT gp.model_key, gp.p, gp.pos,
             (SELECT SUM(y) FROM s WHERE s.model_key = gp.model_key AND s.p >= gp.p) AS tp,
             (SELECT SUM(1 - y) FROM s WHERE s.model_key = gp.model_key AND s.p >= gp.p) AS fp FROM gp),
ap AS (SELECT tt.model_key, CASE WHEN tt.npos > 0 THEN SUM(cu.pos / tt.npos * cu.tp / (cu.tp + cu.fp)) END AS average_precision,
              CASE WHEN tt.npos > 0 AND tt.nneg > 0 THEN GREATEST(MAX(cu.tp / tt.npos - cu.fp / tt.nneg), 0e0) END AS ks_statistic
       FROM tt JOIN cu USING (model_key) GROUP BY tt.model_key, tt.npos, tt.nneg),
g AS (SELECT i, CASE WHEN i = 98 THEN 0.99e0 ELSE 0.01e0 + i * (0.98e0 / 98) END AS t FROM range(99) r(i)),
cost AS (SELECT s.model_key, g.t, COUNT(*) AS n,
                SUM(CASE WHEN s.p >= g.t AND s.y = 0 THEN 1 ELSE 0 END) AS fp,
                SUM(CASE WHEN s.p < g.t AND s.y = 1 THEN 1 ELSE 0 END) AS fn
         FROM s CROSS JOIN g GROUP BY s.model_key, g.t),
opt AS (SELECT model_key, arg_min(t, (fp + 5 * fn, t)) AS t, MIN(fp + 5 * fn) * 1e0 AS business_cost, ANY_VALUE(n) AS n
        FROM cost GROUP BY model_key),
prob AS (SELECT model_key, AVG((p - y) * (p - y)) AS brier_score,
                AVG(-(y * ln(LEAST(GREATEST(p, pow(2e0, -52)), 1e0 - pow(2e0, -52)))
                      + (1 - y) * ln(1 - LEAST(GREATEST(p, pow(2e0, -52)), 1e0 - pow(2e0, -52))))) AS log_loss
         FROM s GROUP BY model_key),
e AS (SELECT k, k * 1e-1 AS lo, (k + 1) * 1e-1 AS hi FROM range(10) r(k)),
eb AS (SELECT s.model_key, COUNT(*) AS cnt, AVG(s.p) AS mp, AVG(s.y) AS my
       FROM s JOIN e ON s.p >= e.lo AND (s.p < e.hi OR (e.k = 9 AND s.p <= e.hi)) GROUP BY s.model_key, e.k),
ece AS (SELECT tt.model_key, COALESCE(SUM(eb.cnt / tt.n * abs(eb.mp - eb.my)), 0e0) AS ece
        FROM tt LEFT JOIN eb USING (model_key) GROUP BY tt.model_key),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_key ORDER BY p DESC, SK_ID_CURR) AS rn FROM s),
top AS (SELECT rk.model_key, CAST(GREATEST(1, CEIL(1e-1 * ANY_VALUE(tt.n))) AS BIGINT) AS k,
               SUM(CASE WHEN rk.rn <= GREATEST(1, CEIL(1e-1 * tt.n)) THEN rk.y ELSE 0 END) AS top_pos,
               ANY_VALUE(tt.npos) AS npos, ANY_VALUE(tt.n) AS n
        FROM rk JOIN tt USING (model_key) GROUP BY rk.model_key),
lift AS (SELECT model_key, CASE WHEN npos > 0 THEN top_pos / npos ELSE 0e0 END AS top_decile_capture_rate,
                CASE WHEN npos > 0 THEN (top_pos / k) / (npos / n) ELSE 0e0 END AS top_decile_lift FROM top),
c AS (SELECT s.model_key, ANY_VALUE(opt.t) AS t,
             CAST(SUM(CASE WHEN s.p < opt.t AND s.y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
             CAST(SUM(CASE WHEN s.p >= opt.t AND s.y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
             CAST(SUM(CASE WHEN s.p < opt.t AND s.y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
             CAST(SUM(CASE WHEN s.p >= opt.t AND s.y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp
      FROM s JOIN opt USING (model_key) GROUP BY s.model_key),
cr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0e0 END AS pp,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0e0 END AS rr FROM c),
card AS (
SELECT cr.model_key, cr.t AS threshold, auc.roc_auc, ap.average_precision, prob.brier_score, prob.log_loss,
       ap.ks_statistic, ece.ece, pp AS precision_at_threshold, rr AS recall_at_threshold,
       CASE WHEN pp + rr > 0 THEN 2 * pp * rr / (pp + rr) ELSE 0e0 END AS f1_at_threshold,
       lift.top_decile_capture_rate, lift.top_decile_lift, tn, fp, fn, tp,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0e0 END AS specificity,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0e0 END AS false_positive_rate,
       CASE WHEN fn + tp > 0 THEN fn / (fn + tp) ELSE 0e0 END AS false_negative_rate,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0e0 END AS npv,
       (tn + fn) / (tn + fp + fn + tp) AS approval_rate,
       1 - (tn + fn) / (tn + fp + fn + tp) AS rejection_rate,
       CASE WHEN fn + tn > 0 THEN fn / (fn + tn) ELSE 0e0 END AS bad_rate_approved,
       rr AS default_capture_rate,
       (rr + CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0e0 END) / 2 AS balanced_accuracy
FROM cr JOIN auc USING (model_key) JOIN ap USING (model_key) JOIN prob USING (model_key)
     JOIN ece USING (model_key) JOIN lift USING (model_key)),
rnk AS (SELECT card.model_key, ROW_NUMBER() OVER (ORDER BY roc_auc DESC NULLS LAST, average_precision DESC NULLS LAST,
                                                  (card.model_key <> 'baseline'), card.model_key) AS r
        FROM card),
per AS (SELECT card.*, opt.business_cost, rnk.r, tn + fp + fn + tp AS n FROM card JOIN opt USING (model_key) JOIN rnk USING (model_key)),
w AS (SELECT * FROM per WHERE r = 1),
b AS (SELECT * FROM per WHERE model_key = 'baseline')
SELECT w.model_key AS winner_model, b.business_cost AS baseline_cost, w.business_cost AS winner_cost,
       b.business_cost - w.business_cost AS cost_saved,
       CASE WHEN b.business_cost <> 0 THEN 100 * (b.business_cost - w.business_cost) / b.business_cost ELSE 0e0 END AS cost_saved_pct,
       b.default_capture_rate AS baseline_capture, w.default_capture_rate AS winner_capture,
       1000 * b.approval_rate AS baseline_approvals_per_1k, 1000 * w.approval_rate AS winner_approvals_per_1k,
       1000 * b.rejection_rate AS baseline_rejections_per_1k, 1000 * w.rejection_rate AS winner_rejections_per_1k,
       1000 * w.fn / w.n AS winner_fn_per_1k, 1000 * w.fp / w.n AS winner_fp_per_1k
FROM w CROSS JOIN b
