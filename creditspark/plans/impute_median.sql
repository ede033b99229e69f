-- Median of each numeric feature (business features added, protected columns left out) over labelled applications.
WITH t0 AS (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED) FROM application_train),
t AS (SELECT *, -DAYS_BIRTH / 365e0 AS AGE_YEARS, -DAYS_EMPLOYED / 365e0 AS EMPLOYED_YEARS,
       CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_TO_INCOME_RATIO,
       CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_TO_INCOME_RATIO,
       CASE WHEN AMT_GOODS_PRICE <> 0 THEN AMT_CREDIT / AMT_GOODS_PRICE END AS CREDIT_TO_GOODS_RATIO,
       CASE WHEN AMT_CREDIT <> 0 THEN AMT_ANNUITY / AMT_CREDIT END AS ANNUITY_TO_CREDIT_RATIO,
       CASE WHEN DAYS_BIRTH <> 0 THEN DAYS_EMPLOYED * 1e0 / DAYS_BIRTH END AS EMPLOYED_TO_AGE_RATIO,
       CASE WHEN CNT_FAM_MEMBERS <> 0 THEN AMT_INCOME_TOTAL / CNT_FAM_MEMBERS END AS INCOME_PER_FAMILY_MEMBER FROM t0),
l AS (UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ('SK_ID_CURR', 'TARGET', 'DAYS_BIRTH', 'AGE_YEARS')
                                     AND c IN ('CNT_CHILDREN', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_ANNUITY', 'AMT_GOODS_PRICE',
                                               'DAYS_EMPLOYED', 'DAYS_REGISTRATION', 'DAYS_ID_PUBLISH', 'CNT_FAM_MEMBERS',
                                               'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3', 'EMPLOYED_YEARS',
                                               'CREDIT_TO_INCOME_RATIO', 'ANNUITY_TO_INCOME_RATIO', 'CREDIT_TO_GOODS_RATIO',
                                               'ANNUITY_TO_CREDIT_RATIO', 'EMPLOYED_TO_AGE_RATIO', 'INCOME_PER_FAMILY_MEMBER'))::DOUBLE
               FROM t)
      ON COLUMNS(*) INTO NAME column_name VALUE x)
SELECT column_name, quantile_cont(x, 5e-1) AS fill_value FROM l WHERE x IS NOT NULL GROUP BY column_name
