-- Indicators of unlabelled applicants' categories seen in training (after the mode fill).
WITH l AS (SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS v FROM application_train UNION ALL
      SELECT 'FLAG_OWN_CAR', FLAG_OWN_CAR FROM application_train UNION ALL
      SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM application_train UNION ALL
      SELECT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM application_train UNION ALL
      SELECT 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM application_train UNION ALL
      SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM application_train UNION ALL
      SELECT 'ORGANIZATION_TYPE', ORGANIZATION_TYPE FROM application_train),
cnt AS (SELECT column_name, v, COUNT(*) AS n FROM l WHERE v IS NOT NULL GROUP BY column_name, v),
modes AS (SELECT column_name, arg_min(v, (-n, v)) AS fill_value FROM cnt GROUP BY column_name),
cats AS (SELECT DISTINCT l.column_name, COALESCE(l.v, m.fill_value) AS value FROM l LEFT JOIN modes m USING (column_name)),
te AS (SELECT SK_ID_CURR, 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS v FROM application_test UNION ALL
       SELECT SK_ID_CURR, 'FLAG_OWN_CAR', FLAG_OWN_CAR FROM application_test UNION ALL
       SELECT SK_ID_CURR, 'NAME_INCOME_TYPE', NAME_INCOME_TYPE FROM application_test UNION ALL
       SELECT SK_ID_CURR, 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM application_test UNION ALL
       SELECT SK_ID_CURR, 'NAME_HOUSING_TYPE', NAME_HOUSING_TYPE FROM application_test UNION ALL
       SELECT SK_ID_CURR, 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM application_test UNION ALL
       SELECT SK_ID_CURR, 'ORGANIZATION_TYPE', ORGANIZATION_TYPE FROM application_test)
SELECT te.SK_ID_CURR, te.column_name, 'cat__' || te.column_name || '_' || COALESCE(te.v, m.fill_value) AS indicator
FROM te LEFT JOIN modes m USING (column_name)
JOIN cats c ON c.column_name = te.column_name AND c.value = COALESCE(te.v, m.fill_value)
