-- Requests parsed into feature maps with one error per request.
WITH r AS (
  SELECT request_id, SK_ID_CURR, sent_at, body,
         COALESCE(json_valid(body), false) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AS is_obj
  FROM decision_requests),
f AS (SELECT *, CASE WHEN is_obj THEN json_extract(body, '$.features') END AS fe FROM r),
g AS (SELECT *, COALESCE(json_type(fe) = 'OBJECT', false) AS has_obj FROM f),
m AS (SELECT *, CASE WHEN has_obj THEN map_entries(CAST(fe AS MAP(VARCHAR, JSON))) END AS ent FROM g),
v AS (SELECT *,
        CASE WHEN has_obj THEN len(list_filter(ent, lambda e:
            NOT (COALESCE(json_type(e.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
                 OR (COALESCE(json_type(e.value) = 'VARCHAR', false)
                     AND regexp_full_match(e.value ->> '$', '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'))))) END AS bad
      FROM m)
SELECT request_id, SK_ID_CURR, CAST(sent_at AS TIMESTAMP) AS sent_at,
       CASE WHEN is_obj AND has_obj AND bad = 0
            THEN map_from_entries(list_transform(ent, lambda e: {'k': e.key, 'v': CAST(e.value ->> '$' AS DOUBLE)})) END
         AS features,
       CASE WHEN NOT is_obj THEN 'malformed_json' WHEN NOT has_obj THEN 'missing_features'
            WHEN bad > 0 THEN 'invalid_value' END AS error
FROM v
