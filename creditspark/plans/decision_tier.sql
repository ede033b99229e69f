-- Tier re-derived at 0.15 / 0.35 against the served tier.
WITH d AS (SELECT DISTINCT * FROM decision_log),
t AS (SELECT request_id, model_key, pd_score,
             CASE WHEN pd_score IS NOT NULL AND NOT isnan(pd_score) AND pd_score < 15e-2 THEN 'AUTO_APPROVE'
                  WHEN pd_score IS NOT NULL AND NOT isnan(pd_score) AND pd_score < 35e-2 THEN 'MANUAL_REVIEW'
                  ELSE 'AUTO_DECLINE' END AS tier, decision_tier AS served_tier FROM d)
SELECT request_id, model_key, pd_score, tier, served_tier, COALESCE(served_tier = tier, false) AS matches FROM t
