-- Most frequent value of each categorical feature, ties to the smallest.
WITH l AS (UNPIVOT (SELECT NAME_CONTRACT_TYPE, FLAG_OWN_CAR, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_HOUSING_TYPE,
                     OCCUPATION_TYPE, ORGANIZATION_TYPE FROM application_train)
      ON COLUMNS(*) INTO NAME column_name VALUE v),
cnt AS (SELECT column_name, v, COUNT(*) AS n FROM l WHERE v IS NOT NULL GROUP BY column_name, v),
modes AS (SELECT column_name, arg_min(v, (-n, v)) AS fill_value, MAX(n) AS frequency FROM cnt GROUP BY column_name)
SELECT column_name, fill_value, CAST(frequency AS BIGINT) AS frequency FROM modes
