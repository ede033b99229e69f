-- Sizes, widths, default rate and class counts of the labelled and unlabelled modelling parts.
-- Both parts carry the application columns (label included) plus 8 business features and the
-- 134 history aggregates.
WITH w AS (SELECT COUNT(*) + 8 + 134 AS cols FROM (DESCRIBE application_train))
SELECT CAST((SELECT COUNT(*) FROM application_train) AS BIGINT) AS train_rows, CAST(w.cols AS BIGINT) AS train_columns,
       CAST((SELECT COUNT(*) FROM application_test) AS BIGINT) AS test_rows, CAST(w.cols AS BIGINT) AS test_columns,
       (SELECT AVG(TARGET) FROM application_train) AS target_rate,
       CAST((SELECT COUNT(*) FROM application_train WHERE TARGET = 0) AS BIGINT) AS target_count_0,
       CAST((SELECT COUNT(*) FROM application_train WHERE TARGET = 1) AS BIGINT) AS target_count_1
FROM w
