-- Keyword-rule reasons (first match on the lower-cased name) for the modelling frame's feature names: application columns, business features and history aggregates.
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
names AS (SELECT feature FROM app UNION ALL SELECT feature FROM biz UNION ALL SELECT feature FROM agg)
SELECT feature,
       CASE WHEN lower(feature) LIKE '%ext_source%' THEN 'External Credit Bureau Score'
            WHEN lower(feature) LIKE '%employed%' THEN 'Employment History Length'
            WHEN lower(feature) LIKE '%annuity%' THEN 'Debt Burden (Annuity)'
            WHEN lower(feature) LIKE '%days_birth%' OR lower(feature) LIKE '%age%' THEN 'Applicant Age Profile'
            WHEN lower(feature) LIKE '%credit%' THEN 'Total Credit Amount Requested'
            WHEN lower(feature) LIKE '%goods%' THEN 'Asset Value to Loan Ratio'
            WHEN lower(feature) LIKE '%payment%' OR lower(feature) LIKE '%dpd%' THEN 'Historical Payment Behavior'
            ELSE 'Applicant Financial/Demographic Profile' END AS reason
FROM names
