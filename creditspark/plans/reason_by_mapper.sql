-- Ordered-mapper reasons for the modelling frame's feature names: application columns, business features and history aggregates.
WITH app AS (SELECT column_name AS feature FROM (DESCRIBE application_train)
             WHERE column_name NOT IN ('SK_ID_CURR', 'TARGET')),
biz AS (SELECT * FROM (VALUES ('AGE_YEARS'), ('EMPLOYED_YEARS'), ('CREDIT_TO_INCOME_RATIO'), ('ANNUITY_TO_INCOME_RATIO'),
                              ('CREDIT_TO_GOODS_RATIO'), ('ANNUITY_TO_CREDIT_RATIO'), ('EMPLOYED_TO_AGE_RATIO'),
                              ('INCOME_PER_FAMILY_MEMBER')) v(feature)),
hist AS (SELECT * FROM (VALUES ('bureau', 'DAYS_CREDIT'),
                ('bureau', 'CREDIT_DAY_OVERDUE'),
                ('bureau', 'DAYS_CREDIT_ENDDATE'),
                ('bureau', 'AMT_CREDIT_MAX_OVERDUE'),
                ('bureau', 'AMT_CREDIT_SUM'),
                ('bureau', 'AMT_CREDIT_SUM_DEBT'),
                ('bureau', 'AMT_CREDIT_SUM_LIMIT'),
                ('bureau', 'AMT_CREDIT_SUM_OVERDUE'),
                ('bureau', 'CNT_CREDIT_PROLONG'),
                ('bureau', 'AMT_ANNUITY'),
                ('prev', 'AMT_ANNUITY'),
                ('prev', 'AMT_APPLICATION'),
                ('prev', 'AMT_CREDIT'),
                ('prev', 'AMT_DOWN_PAYMENT'),
                ('prev', 'AMT_GOODS_PRICE'),
                ('prev', 'HOUR_APPR_PROCESS_START'),
                ('prev', 'RATE_DOWN_PAYMENT'),
                ('prev', 'DAYS_DECISION'),
                ('prev', 'CNT_PAYMENT'),
                ('pos', 'MONTHS_BALANCE'),
                ('pos', 'CNT_INSTALMENT'),
                ('pos', 'CNT_INSTALMENT_FUTURE'),
                ('pos', 'SK_DPD'),
                ('pos', 'SK_DPD_DEF'),
                ('inst', 'DAYS_INSTALMENT'),
                ('inst', 'DAYS_ENTRY_PAYMENT'),
                ('inst', 'AMT_INSTALMENT'),
                ('inst', 'AMT_PAYMENT'),
                ('inst', 'NUM_INSTALMENT_NUMBER'),
                ('inst', 'INST_DAYS_PAST_DUE'),
                ('inst', 'INST_DAYS_EARLY'),
                ('inst', 'INST_PAYMENT_GAP'),
                ('inst', 'INST_PAYMENT_RATIO'),
                ('cc', 'MONTHS_BALANCE'),
                ('cc', 'AMT_BALANCE'),
                ('cc', 'AMT_CREDIT_LIMIT_ACTUAL'),
                ('cc', 'AMT_DRAWINGS_CURRENT'),
                ('cc', 'AMT_INST_MIN_REGULARITY'),
                ('cc', 'AMT_PAYMENT_CURRENT'),
                ('cc', 'AMT_TOTAL_RECEIVABLE'),
                ('cc', 'CNT_DRAWINGS_CURRENT'),
                ('cc', 'SK_DPD'),
                ('cc', 'SK_DPD_DEF')) v(prefix, col)),
agg AS (SELECT prefix || '_' || col || '_' || a AS feature FROM hist, (VALUES ('mean'), ('max'), ('min')) s(a)
        UNION ALL SELECT prefix || '_record_count' FROM (VALUES ('bureau'), ('prev'), ('pos'), ('inst'), ('cc')) p(prefix)),
names AS (SELECT feature FROM app UNION ALL SELECT feature FROM biz UNION ALL SELECT feature FROM agg),
mapper AS (SELECT * FROM (VALUES (1, 'ext_source_1', 'External Credit Bureau Score'), (2, 'ext_source_2', 'External Credit Bureau Score'),
                                 (3, 'ext_source_3', 'External Credit Bureau Score'), (4, 'days_employed', 'Employment History Length'),
                                 (5, 'amt_annuity', 'Debt Burden (Annuity)'), (6, 'days_birth', 'Applicant Age Profile'),
                                 (7, 'amt_credit', 'Total Credit Amount Requested'),
                                 (8, 'amt_goods_price', 'Asset Value to Loan Ratio')) v(ord, k, reason))
SELECT n.feature,
       COALESCE((SELECT reason FROM mapper WHERE k = n.feature),
                (SELECT arg_min(reason, ord) FROM mapper WHERE contains(lower(n.feature), k)),
                'Applicant Financial/Demographic Profile') AS reason
FROM names n
