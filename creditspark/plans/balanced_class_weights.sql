-- Balanced class weights n / (k x class count).
WITH c AS (SELECT CAST(TARGET AS INTEGER) AS TARGET, COUNT(*) AS row_count FROM application_train
           WHERE TARGET IS NOT NULL GROUP BY TARGET)
SELECT TARGET, CAST(row_count AS BIGINT) AS row_count,
       (SELECT SUM(row_count) FROM c) / ((SELECT COUNT(*) FROM c) * row_count) AS class_weight
FROM c
