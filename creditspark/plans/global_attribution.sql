-- Mean absolute attribution per feature over unlabelled applicants, ranked.
WITH t0 AS (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED) FROM application_train),
tr AS (SELECT *, -DAYS_BIRTH / 365e0 AS AGE_YEARS, -DAYS_EMPLOYED / 365e0 AS EMPLOYED_YEARS,
       CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_TO_INCOME_RATIO,
       CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_TO_INCOME_RATIO,
       CASE WHEN AMT_GOODS_PRICE <> 0 THEN AMT_CREDIT / AMT_GOODS_PRICE END AS CREDIT_TO_GOODS_RATIO,
       CASE WHEN AMT_CREDIT <> 0 THEN AMT_ANNUITY / AMT_CREDIT END AS ANNUITY_TO_CREDIT_RATIO,
       CASE WHEN DAYS_BIRTH <> 0 THEN DAYS_EMPLOYED * 1e0 / DAYS_BIRTH END AS EMPLOYED_TO_AGE_RATIO,
       CASE WHEN CNT_FAM_MEMBERS <> 0 THEN AMT_INCOME_TOTAL / CNT_FAM_MEMBERS END AS INCOME_PER_FAMILY_MEMBER FROM t0),
med AS (SELECT quantile_cont(EXT_SOURCE_2, 5e-1) AS m0, quantile_cont(CREDIT_TO_INCOME_RATIO, 5e-1) AS m1 FROM tr),
te AS (SELECT SK_ID_CURR, EXT_SOURCE_2,
              CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_TO_INCOME_RATIO
       FROM application_test),
x AS (SELECT te.SK_ID_CURR, COALESCE(te.EXT_SOURCE_2, med.m0) AS x0, COALESCE(te.CREDIT_TO_INCOME_RATIO, med.m1) AS x1
      FROM te CROSS JOIN med),
sc AS (SELECT SK_ID_CURR, x0, x1, CASE WHEN x0 <= 5e-1 THEN (CASE WHEN x1 <= 2e0 THEN 1e0 ELSE 2e0 END) ELSE -1e0 END AS margin,
              CASE WHEN x0 <= 5e-1 AND x1 <= 2e0 THEN 1.425e0 WHEN x0 <= 5e-1 THEN 1.725e0
                   WHEN x1 <= 2e0 THEN -0.95e0 ELSE -1.15e0 END AS a0,
              CASE WHEN x0 <= 5e-1 AND x1 <= 2e0 THEN -0.525e0 WHEN x0 <= 5e-1 THEN 0.175e0
                   WHEN x1 <= 2e0 THEN -0.15e0 ELSE 0.05e0 END AS a1
       FROM x),
l AS (SELECT 'EXT_SOURCE_2' AS feature, abs(a0) AS v FROM sc UNION ALL SELECT 'CREDIT_TO_INCOME_RATIO', abs(a1) FROM sc),
g AS (SELECT feature, AVG(v) AS mean_abs_attribution FROM l GROUP BY feature)
SELECT feature, mean_abs_attribution,
       CAST(ROW_NUMBER() OVER (ORDER BY mean_abs_attribution DESC, feature) AS INTEGER) AS rank
FROM g QUALIFY rank <= 30
