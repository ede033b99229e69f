-- Mean, max and min of each installments_payments column and the row count per applicant.
SELECT SK_ID_CURR,
       AVG(DAYS_INSTALMENT) AS inst_DAYS_INSTALMENT_mean, MAX(DAYS_INSTALMENT) * 1e0 AS inst_DAYS_INSTALMENT_max, MIN(DAYS_INSTALMENT) * 1e0 AS inst_DAYS_INSTALMENT_min,
       AVG(DAYS_ENTRY_PAYMENT) AS inst_DAYS_ENTRY_PAYMENT_mean, MAX(DAYS_ENTRY_PAYMENT) * 1e0 AS inst_DAYS_ENTRY_PAYMENT_max, MIN(DAYS_ENTRY_PAYMENT) * 1e0 AS inst_DAYS_ENTRY_PAYMENT_min,
       AVG(AMT_INSTALMENT) AS inst_AMT_INSTALMENT_mean, MAX(AMT_INSTALMENT) * 1e0 AS inst_AMT_INSTALMENT_max, MIN(AMT_INSTALMENT) * 1e0 AS inst_AMT_INSTALMENT_min,
       AVG(AMT_PAYMENT) AS inst_AMT_PAYMENT_mean, MAX(AMT_PAYMENT) * 1e0 AS inst_AMT_PAYMENT_max, MIN(AMT_PAYMENT) * 1e0 AS inst_AMT_PAYMENT_min,
       AVG(NUM_INSTALMENT_NUMBER) AS inst_NUM_INSTALMENT_NUMBER_mean, MAX(NUM_INSTALMENT_NUMBER) * 1e0 AS inst_NUM_INSTALMENT_NUMBER_max, MIN(NUM_INSTALMENT_NUMBER) * 1e0 AS inst_NUM_INSTALMENT_NUMBER_min,
       AVG(INST_DAYS_PAST_DUE) AS inst_INST_DAYS_PAST_DUE_mean, MAX(INST_DAYS_PAST_DUE) * 1e0 AS inst_INST_DAYS_PAST_DUE_max, MIN(INST_DAYS_PAST_DUE) * 1e0 AS inst_INST_DAYS_PAST_DUE_min,
       AVG(INST_DAYS_EARLY) AS inst_INST_DAYS_EARLY_mean, MAX(INST_DAYS_EARLY) * 1e0 AS inst_INST_DAYS_EARLY_max, MIN(INST_DAYS_EARLY) * 1e0 AS inst_INST_DAYS_EARLY_min,
       AVG(INST_PAYMENT_GAP) AS inst_INST_PAYMENT_GAP_mean, MAX(INST_PAYMENT_GAP) * 1e0 AS inst_INST_PAYMENT_GAP_max, MIN(INST_PAYMENT_GAP) * 1e0 AS inst_INST_PAYMENT_GAP_min,
       AVG(INST_PAYMENT_RATIO) AS inst_INST_PAYMENT_RATIO_mean, MAX(INST_PAYMENT_RATIO) * 1e0 AS inst_INST_PAYMENT_RATIO_max, MIN(INST_PAYMENT_RATIO) * 1e0 AS inst_INST_PAYMENT_RATIO_min,
       CAST(COUNT(*) AS BIGINT) AS inst_record_count
FROM (SELECT *,
         CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN 0e0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS INST_DAYS_PAST_DUE,
         CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT < 0 THEN 0e0 ELSE DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT END AS INST_DAYS_EARLY,
         AMT_PAYMENT - AMT_INSTALMENT AS INST_PAYMENT_GAP,
         CASE WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT END AS INST_PAYMENT_RATIO
       FROM installments_payments) t
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
