-- PSI of every numeric application column, labelled (reference) against unlabelled (current).
WITH tr AS (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED)
            FROM application_train),
te AS (SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED)
       FROM application_test),
cols AS (SELECT 'r' AS side, CNT_CHILDREN * 1e0 AS CNT_CHILDREN, AMT_INCOME_TOTAL * 1e0 AS AMT_INCOME_TOTAL,
                AMT_CREDIT * 1e0 AS AMT_CREDIT, AMT_ANNUITY * 1e0 AS AMT_ANNUITY, AMT_GOODS_PRICE * 1e0 AS AMT_GOODS_PRICE,
                DAYS_BIRTH * 1e0 AS DAYS_BIRTH, DAYS_EMPLOYED * 1e0 AS DAYS_EMPLOYED,
                DAYS_REGISTRATION * 1e0 AS DAYS_REGISTRATION, DAYS_ID_PUBLISH * 1e0 AS DAYS_ID_PUBLISH,
                CNT_FAM_MEMBERS * 1e0 AS CNT_FAM_MEMBERS, EXT_SOURCE_1 * 1e0 AS EXT_SOURCE_1,
                EXT_SOURCE_2 * 1e0 AS EXT_SOURCE_2, EXT_SOURCE_3 * 1e0 AS EXT_SOURCE_3 FROM tr
         UNION ALL
         SELECT 'c', CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH,
                DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2,
                EXT_SOURCE_3 FROM te),
v AS (SELECT * FROM (UNPIVOT cols ON COLUMNS(* EXCLUDE (side)) INTO NAME g VALUE x) WHERE x IS NOT NULL),
q AS (SELECT g, list_sort(list_distinct(quantile_cont(x, [0e0, 1e-1, 2e-1, 3e-1, 4e-1, 5e-1, 6e-1, 7e-1, 8e-1, 9e-1, 1e0]))) AS qd,
             MIN(x) AS lo, CASE WHEN MAX(x) = MIN(x) THEN MIN(x) + 1e-6 ELSE MAX(x) END AS hi2
      FROM v WHERE side = 'r' GROUP BY g),
e AS (SELECT g, CASE WHEN len(qd) >= 3 THEN qd
                 ELSE list_transform(range(11), lambda k: CASE WHEN k = 10 THEN hi2 ELSE lo + k * ((hi2 - lo) / 10) END) END AS raw FROM q),
ed AS (SELECT g, raw[2:len(raw) - 1] AS inner_edges FROM e),
b AS (SELECT v.g, v.side, len(list_filter(ed.inner_edges, lambda z: z <= v.x)) AS j FROM v JOIN ed USING (g)),
sh AS (SELECT b.g, b.j,
             GREATEST(COUNT(*) FILTER (WHERE b.side = 'r') / GREATEST((SELECT COUNT(*) FROM v v2 WHERE v2.g = b.g AND v2.side = 'r'), 1), 1e-6) AS r,
             GREATEST(COUNT(*) FILTER (WHERE b.side = 'c') / GREATEST((SELECT COUNT(*) FROM v v2 WHERE v2.g = b.g AND v2.side = 'c'), 1), 1e-6) AS c
      FROM b GROUP BY b.g, b.j)
SELECT g AS feature, SUM((c - r) * ln(c / r)) AS psi FROM sh GROUP BY g
