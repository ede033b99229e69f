-- Mean, max and min of each credit_card_balance column and the row count per applicant.
SELECT SK_ID_CURR,
       AVG(MONTHS_BALANCE) AS cc_MONTHS_BALANCE_mean, MAX(MONTHS_BALANCE) * 1e0 AS cc_MONTHS_BALANCE_max, MIN(MONTHS_BALANCE) * 1e0 AS cc_MONTHS_BALANCE_min,
       AVG(AMT_BALANCE) AS cc_AMT_BALANCE_mean, MAX(AMT_BALANCE) * 1e0 AS cc_AMT_BALANCE_max, MIN(AMT_BALANCE) * 1e0 AS cc_AMT_BALANCE_min,
       AVG(AMT_CREDIT_LIMIT_ACTUAL) AS cc_AMT_CREDIT_LIMIT_ACTUAL_mean, MAX(AMT_CREDIT_LIMIT_ACTUAL) * 1e0 AS cc_AMT_CREDIT_LIMIT_ACTUAL_max, MIN(AMT_CREDIT_LIMIT_ACTUAL) * 1e0 AS cc_AMT_CREDIT_LIMIT_ACTUAL_min,
       AVG(AMT_DRAWINGS_CURRENT) AS cc_AMT_DRAWINGS_CURRENT_mean, MAX(AMT_DRAWINGS_CURRENT) * 1e0 AS cc_AMT_DRAWINGS_CURRENT_max, MIN(AMT_DRAWINGS_CURRENT) * 1e0 AS cc_AMT_DRAWINGS_CURRENT_min,
       AVG(AMT_INST_MIN_REGULARITY) AS cc_AMT_INST_MIN_REGULARITY_mean, MAX(AMT_INST_MIN_REGULARITY) * 1e0 AS cc_AMT_INST_MIN_REGULARITY_max, MIN(AMT_INST_MIN_REGULARITY) * 1e0 AS cc_AMT_INST_MIN_REGULARITY_min,
       AVG(AMT_PAYMENT_CURRENT) AS cc_AMT_PAYMENT_CURRENT_mean, MAX(AMT_PAYMENT_CURRENT) * 1e0 AS cc_AMT_PAYMENT_CURRENT_max, MIN(AMT_PAYMENT_CURRENT) * 1e0 AS cc_AMT_PAYMENT_CURRENT_min,
       AVG(AMT_TOTAL_RECEIVABLE) AS cc_AMT_TOTAL_RECEIVABLE_mean, MAX(AMT_TOTAL_RECEIVABLE) * 1e0 AS cc_AMT_TOTAL_RECEIVABLE_max, MIN(AMT_TOTAL_RECEIVABLE) * 1e0 AS cc_AMT_TOTAL_RECEIVABLE_min,
       AVG(CNT_DRAWINGS_CURRENT) AS cc_CNT_DRAWINGS_CURRENT_mean, MAX(CNT_DRAWINGS_CURRENT) * 1e0 AS cc_CNT_DRAWINGS_CURRENT_max, MIN(CNT_DRAWINGS_CURRENT) * 1e0 AS cc_CNT_DRAWINGS_CURRENT_min,
       AVG(SK_DPD) AS cc_SK_DPD_mean, MAX(SK_DPD) * 1e0 AS cc_SK_DPD_max, MIN(SK_DPD) * 1e0 AS cc_SK_DPD_min,
       AVG(SK_DPD_DEF) AS cc_SK_DPD_DEF_mean, MAX(SK_DPD_DEF) * 1e0 AS cc_SK_DPD_DEF_max, MIN(SK_DPD_DEF) * 1e0 AS cc_SK_DPD_DEF_min,
       CAST(COUNT(*) AS BIGINT) AS cc_record_count
FROM credit_card_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
