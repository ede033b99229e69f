-- Mean, max and min of each pos_cash_balance column and the row count per applicant.
SELECT SK_ID_CURR,
       AVG(MONTHS_BALANCE) AS pos_MONTHS_BALANCE_mean, MAX(MONTHS_BALANCE) * 1e0 AS pos_MONTHS_BALANCE_max, MIN(MONTHS_BALANCE) * 1e0 AS pos_MONTHS_BALANCE_min,
       AVG(CNT_INSTALMENT) AS pos_CNT_INSTALMENT_mean, MAX(CNT_INSTALMENT) * 1e0 AS pos_CNT_INSTALMENT_max, MIN(CNT_INSTALMENT) * 1e0 AS pos_CNT_INSTALMENT_min,
       AVG(CNT_INSTALMENT_FUTURE) AS pos_CNT_INSTALMENT_FUTURE_mean, MAX(CNT_INSTALMENT_FUTURE) * 1e0 AS pos_CNT_INSTALMENT_FUTURE_max, MIN(CNT_INSTALMENT_FUTURE) * 1e0 AS pos_CNT_INSTALMENT_FUTURE_min,
       AVG(SK_DPD) AS pos_SK_DPD_mean, MAX(SK_DPD) * 1e0 AS pos_SK_DPD_max, MIN(SK_DPD) * 1e0 AS pos_SK_DPD_min,
       AVG(SK_DPD_DEF) AS pos_SK_DPD_DEF_mean, MAX(SK_DPD_DEF) * 1e0 AS pos_SK_DPD_DEF_max, MIN(SK_DPD_DEF) * 1e0 AS pos_SK_DPD_DEF_min,
       CAST(COUNT(*) AS BIGINT) AS pos_record_count
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
