-- Distinct requests per model carrying each reason code, and their share.
WITH d AS (SELECT DISTINCT * FROM decision_log),
m AS (SELECT model_key, COUNT(DISTINCT request_id) AS n FROM d GROUP BY model_key),
c AS (SELECT model_key, request_id, unnest(reason_codes) AS reason_code FROM d)
SELECT c.model_key, c.reason_code, CAST(COUNT(DISTINCT c.request_id) AS BIGINT) AS decisions,
       COUNT(DISTINCT c.request_id) / ANY_VALUE(m.n) AS share
FROM c JOIN m USING (model_key) WHERE c.reason_code IS NOT NULL GROUP BY c.model_key, c.reason_code
