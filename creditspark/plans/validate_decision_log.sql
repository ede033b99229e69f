-- Response-contract violations of every served decision row.
WITH v AS (
  SELECT request_id, model_key, pd_score, decision_tier,
    list_filter([
      CASE WHEN pd_score IS NULL OR decision_tier IS NULL OR reason_codes IS NULL THEN 'missing_field' END,
      CASE WHEN pd_score IS NOT NULL AND NOT isfinite(pd_score) THEN 'pd_not_finite' END,
      CASE WHEN isfinite(pd_score) AND (pd_score < 0 OR pd_score > 1) THEN 'pd_out_of_range' END,
      CASE WHEN len(reason_codes) > 5 THEN 'too_many_reasons' END,
      CASE WHEN decision_tier IS NOT NULL AND decision_tier NOT IN ('AUTO_APPROVE', 'MANUAL_REVIEW', 'AUTO_DECLINE')
           THEN 'unknown_tier' END], lambda x: x IS NOT NULL) AS violations
  FROM decision_log)
SELECT *, len(violations) = 0 AS is_valid FROM v
