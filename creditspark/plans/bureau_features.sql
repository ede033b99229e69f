-- Mean, max and min of each bureau column and the row count per applicant.
SELECT SK_ID_CURR,
       AVG(DAYS_CREDIT) AS bureau_DAYS_CREDIT_mean, MAX(DAYS_CREDIT) * 1e0 AS bureau_DAYS_CREDIT_max, MIN(DAYS_CREDIT) * 1e0 AS bureau_DAYS_CREDIT_min,
       AVG(CREDIT_DAY_OVERDUE) AS bureau_CREDIT_DAY_OVERDUE_mean, MAX(CREDIT_DAY_OVERDUE) * 1e0 AS bureau_CREDIT_DAY_OVERDUE_max, MIN(CREDIT_DAY_OVERDUE) * 1e0 AS bureau_CREDIT_DAY_OVERDUE_min,
       AVG(DAYS_CREDIT_ENDDATE) AS bureau_DAYS_CREDIT_ENDDATE_mean, MAX(DAYS_CREDIT_ENDDATE) * 1e0 AS bureau_DAYS_CREDIT_ENDDATE_max, MIN(DAYS_CREDIT_ENDDATE) * 1e0 AS bureau_DAYS_CREDIT_ENDDATE_min,
       AVG(AMT_CREDIT_MAX_OVERDUE) AS bureau_AMT_CREDIT_MAX_OVERDUE_mean, MAX(AMT_CREDIT_MAX_OVERDUE) * 1e0 AS bureau_AMT_CREDIT_MAX_OVERDUE_max, MIN(AMT_CREDIT_MAX_OVERDUE) * 1e0 AS bureau_AMT_CREDIT_MAX_OVERDUE_min,
       AVG(AMT_CREDIT_SUM) AS bureau_AMT_CREDIT_SUM_mean, MAX(AMT_CREDIT_SUM) * 1e0 AS bureau_AMT_CREDIT_SUM_max, MIN(AMT_CREDIT_SUM) * 1e0 AS bureau_AMT_CREDIT_SUM_min,
       AVG(AMT_CREDIT_SUM_DEBT) AS bureau_AMT_CREDIT_SUM_DEBT_mean, MAX(AMT_CREDIT_SUM_DEBT) * 1e0 AS bureau_AMT_CREDIT_SUM_DEBT_max, MIN(AMT_CREDIT_SUM_DEBT) * 1e0 AS bureau_AMT_CREDIT_SUM_DEBT_min,
       AVG(AMT_CREDIT_SUM_LIMIT) AS bureau_AMT_CREDIT_SUM_LIMIT_mean, MAX(AMT_CREDIT_SUM_LIMIT) * 1e0 AS bureau_AMT_CREDIT_SUM_LIMIT_max, MIN(AMT_CREDIT_SUM_LIMIT) * 1e0 AS bureau_AMT_CREDIT_SUM_LIMIT_min,
       AVG(AMT_CREDIT_SUM_OVERDUE) AS bureau_AMT_CREDIT_SUM_OVERDUE_mean, MAX(AMT_CREDIT_SUM_OVERDUE) * 1e0 AS bureau_AMT_CREDIT_SUM_OVERDUE_max, MIN(AMT_CREDIT_SUM_OVERDUE) * 1e0 AS bureau_AMT_CREDIT_SUM_OVERDUE_min,
       AVG(CNT_CREDIT_PROLONG) AS bureau_CNT_CREDIT_PROLONG_mean, MAX(CNT_CREDIT_PROLONG) * 1e0 AS bureau_CNT_CREDIT_PROLONG_max, MIN(CNT_CREDIT_PROLONG) * 1e0 AS bureau_CNT_CREDIT_PROLONG_min,
       AVG(AMT_ANNUITY) AS bureau_AMT_ANNUITY_mean, MAX(AMT_ANNUITY) * 1e0 AS bureau_AMT_ANNUITY_max, MIN(AMT_ANNUITY) * 1e0 AS bureau_AMT_ANNUITY_min,
       CAST(COUNT(*) AS BIGINT) AS bureau_record_count
FROM bureau
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
