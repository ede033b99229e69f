-- Mean, max and min of each previous_application column and the row count per applicant.
SELECT SK_ID_CURR,
       AVG(AMT_ANNUITY) AS prev_AMT_ANNUITY_mean, MAX(AMT_ANNUITY) * 1e0 AS prev_AMT_ANNUITY_max, MIN(AMT_ANNUITY) * 1e0 AS prev_AMT_ANNUITY_min,
       AVG(AMT_APPLICATION) AS prev_AMT_APPLICATION_mean, MAX(AMT_APPLICATION) * 1e0 AS prev_AMT_APPLICATION_max, MIN(AMT_APPLICATION) * 1e0 AS prev_AMT_APPLICATION_min,
       AVG(AMT_CREDIT) AS prev_AMT_CREDIT_mean, MAX(AMT_CREDIT) * 1e0 AS prev_AMT_CREDIT_max, MIN(AMT_CREDIT) * 1e0 AS prev_AMT_CREDIT_min,
       AVG(AMT_DOWN_PAYMENT) AS prev_AMT_DOWN_PAYMENT_mean, MAX(AMT_DOWN_PAYMENT) * 1e0 AS prev_AMT_DOWN_PAYMENT_max, MIN(AMT_DOWN_PAYMENT) * 1e0 AS prev_AMT_DOWN_PAYMENT_min,
       AVG(AMT_GOODS_PRICE) AS prev_AMT_GOODS_PRICE_mean, MAX(AMT_GOODS_PRICE) * 1e0 AS prev_AMT_GOODS_PRICE_max, MIN(AMT_GOODS_PRICE) * 1e0 AS prev_AMT_GOODS_PRICE_min,
       AVG(HOUR_APPR_PROCESS_START) AS prev_HOUR_APPR_PROCESS_START_mean, MAX(HOUR_APPR_PROCESS_START) * 1e0 AS prev_HOUR_APPR_PROCESS_START_max, MIN(HOUR_APPR_PROCESS_START) * 1e0 AS prev_HOUR_APPR_PROCESS_START_min,
       AVG(RATE_DOWN_PAYMENT) AS prev_RATE_DOWN_PAYMENT_mean, MAX(RATE_DOWN_PAYMENT) * 1e0 AS prev_RATE_DOWN_PAYMENT_max, MIN(RATE_DOWN_PAYMENT) * 1e0 AS prev_RATE_DOWN_PAYMENT_min,
       AVG(DAYS_DECISION) AS prev_DAYS_DECISION_mean, MAX(DAYS_DECISION) * 1e0 AS prev_DAYS_DECISION_max, MIN(DAYS_DECISION) * 1e0 AS prev_DAYS_DECISION_min,
       AVG(CNT_PAYMENT) AS prev_CNT_PAYMENT_mean, MAX(CNT_PAYMENT) * 1e0 AS prev_CNT_PAYMENT_max, MIN(CNT_PAYMENT) * 1e0 AS prev_CNT_PAYMENT_min,
       CAST(COUNT(*) AS BIGINT) AS prev_record_count
FROM previous_application
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
