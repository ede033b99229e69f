-- History features of every decision, from rows of its applicant dated before it.
WITH decisions AS (
  SELECT SK_ID_CURR, CAST(NULL AS BIGINT) AS SK_ID_PREV, 0e0 AS d FROM application_train
  UNION ALL SELECT SK_ID_CURR, NULL, 0e0 FROM application_test
  UNION ALL SELECT SK_ID_CURR, SK_ID_PREV, DAYS_DECISION FROM previous_application),
days AS (SELECT DISTINCT SK_ID_CURR, d FROM decisions),
b AS (SELECT k.SK_ID_CURR, k.d, COUNT(*) AS n, MAX(h.DAYS_CREDIT) - k.d AS latest, AVG(h.AMT_CREDIT_SUM) AS amount, MAX(h.AMT_CREDIT_SUM) AS largest
      FROM days k JOIN bureau h ON h.SK_ID_CURR = k.SK_ID_CURR AND h.DAYS_CREDIT < k.d GROUP BY k.SK_ID_CURR, k.d),
p AS (SELECT k.SK_ID_CURR, k.d, COUNT(*) AS n, AVG(h.AMT_APPLICATION) AS amount, MAX(h.AMT_APPLICATION) AS largest
      FROM days k JOIN previous_application h ON h.SK_ID_CURR = k.SK_ID_CURR AND h.DAYS_DECISION < k.d GROUP BY k.SK_ID_CURR, k.d),
i AS (SELECT k.SK_ID_CURR, k.d, COUNT(*) AS n, AVG(GREATEST(h.DAYS_ENTRY_PAYMENT - h.DAYS_INSTALMENT, 0)) AS late,
             MAX(GREATEST(h.DAYS_ENTRY_PAYMENT - h.DAYS_INSTALMENT, 0)) AS latest,
             AVG(CASE WHEN h.AMT_INSTALMENT <> 0 THEN h.AMT_PAYMENT / h.AMT_INSTALMENT END) AS ratio
      FROM days k JOIN installments_payments h ON h.SK_ID_CURR = k.SK_ID_CURR AND h.DAYS_ENTRY_PAYMENT < k.d GROUP BY k.SK_ID_CURR, k.d)
SELECT s.SK_ID_CURR, s.SK_ID_PREV, b.n AS bureau_record_count, b.latest AS bureau_DAYS_CREDIT_max,
       b.amount AS bureau_AMT_CREDIT_SUM_mean, b.largest AS bureau_AMT_CREDIT_SUM_max,
       p.n AS prev_record_count, p.amount AS prev_AMT_APPLICATION_mean, p.largest AS prev_AMT_APPLICATION_max,
       i.n AS inst_record_count, i.late AS inst_INST_DAYS_PAST_DUE_mean, i.latest AS inst_INST_DAYS_PAST_DUE_max,
       i.ratio AS inst_INST_PAYMENT_RATIO_mean
FROM decisions s LEFT JOIN b USING (SK_ID_CURR, d) LEFT JOIN p USING (SK_ID_CURR, d) LEFT JOIN i USING (SK_ID_CURR, d)
