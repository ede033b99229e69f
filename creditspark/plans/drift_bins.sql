-- Ten drift bins per numeric application column from the labelled table.
WITH t AS (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED)
           FROM application_train),
l AS (UNPIVOT (SELECT CNT_CHILDREN * 1e0 AS CNT_CHILDREN, AMT_INCOME_TOTAL * 1e0 AS AMT_INCOME_TOTAL,
                      AMT_CREDIT * 1e0 AS AMT_CREDIT, AMT_ANNUITY * 1e0 AS AMT_ANNUITY, AMT_GOODS_PRICE * 1e0 AS AMT_GOODS_PRICE,
                      DAYS_BIRTH * 1e0 AS DAYS_BIRTH, DAYS_EMPLOYED * 1e0 AS DAYS_EMPLOYED,
                      DAYS_REGISTRATION * 1e0 AS DAYS_REGISTRATION, DAYS_ID_PUBLISH * 1e0 AS DAYS_ID_PUBLISH,
                      CNT_FAM_MEMBERS * 1e0 AS CNT_FAM_MEMBERS, EXT_SOURCE_1 * 1e0 AS EXT_SOURCE_1,
                      EXT_SOURCE_2 * 1e0 AS EXT_SOURCE_2, EXT_SOURCE_3 * 1e0 AS EXT_SOURCE_3 FROM t)
      ON COLUMNS(*) INTO NAME feature VALUE x),
q AS (SELECT feature, list_sort(list_distinct(quantile_cont(x, [0e0, 1e-1, 2e-1, 3e-1, 4e-1, 5e-1, 6e-1, 7e-1, 8e-1, 9e-1, 1e0]))) AS qd,
             MIN(x) AS lo, CASE WHEN MAX(x) = MIN(x) THEN MIN(x) + 1e-6 ELSE MAX(x) END AS hi2
      FROM l WHERE x IS NOT NULL GROUP BY feature),
e AS (SELECT feature, CASE WHEN len(qd) >= 3 THEN qd
                 ELSE list_transform(range(11), lambda k: CASE WHEN k = 10 THEN hi2 ELSE lo + k * ((hi2 - lo) / 10) END) END AS raw FROM q)
SELECT feature, list_concat(['-infinity'::DOUBLE], raw[2:len(raw) - 1], ['infinity'::DOUBLE]) AS edges FROM e
