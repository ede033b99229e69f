-- Age, employment years and six ratios; 365243 days employed read as missing.
WITH a AS (SELECT SK_ID_CURR, DAYS_BIRTH, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
                  AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, AMT_GOODS_PRICE, CNT_FAM_MEMBERS FROM application_train
           UNION ALL
           SELECT SK_ID_CURR, DAYS_BIRTH, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END,
                  AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, AMT_GOODS_PRICE, CNT_FAM_MEMBERS FROM application_test)
SELECT SK_ID_CURR, DAYS_EMPLOYED, -DAYS_BIRTH / 365e0 AS AGE_YEARS, -DAYS_EMPLOYED / 365e0 AS EMPLOYED_YEARS,
       CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_TO_INCOME_RATIO,
       CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_TO_INCOME_RATIO,
       CASE WHEN AMT_GOODS_PRICE <> 0 THEN AMT_CREDIT / AMT_GOODS_PRICE END AS CREDIT_TO_GOODS_RATIO,
       CASE WHEN AMT_CREDIT <> 0 THEN AMT_ANNUITY / AMT_CREDIT END AS ANNUITY_TO_CREDIT_RATIO,
       CASE WHEN DAYS_BIRTH <> 0 THEN DAYS_EMPLOYED * 1e0 / DAYS_BIRTH END AS EMPLOYED_TO_AGE_RATIO,
       CASE WHEN CNT_FAM_MEMBERS <> 0 THEN AMT_INCOME_TOTAL / CNT_FAM_MEMBERS END AS INCOME_PER_FAMILY_MEMBER
FROM a
