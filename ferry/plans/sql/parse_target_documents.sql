-- Expected result of parse_target_documents, computed with plain SQL.
WITH docs AS (SELECT DISTINCT doc_id, body FROM replica_docs WHERE collection = 'orders'),
inst AS (SELECT doc_id, body, k,
  CASE WHEN json_type(body, '$.' || k) = 'VARCHAR' AND regexp_matches(trim(json_extract_string(body, '$.' || k)), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
       THEN TRY_CAST(trim(json_extract_string(body, '$.' || k)) AS TIMESTAMPTZ) END AS t
  FROM docs, (VALUES ('created_at'), ('updated_at'), ('_source_ts')) v(k))
SELECT d.doc_id AS id,
  CASE WHEN json_type(body, '$.customer_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
       THEN TRY_CAST(json_extract_string(body, '$.customer_id') AS BIGINT) END AS customer_id,
  CASE WHEN json_type(body, '$.status') = 'VARCHAR' THEN json_extract_string(body, '$.status') END AS status,
  CASE WHEN json_type(body, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR (json_type(body, '$.total_amount') = 'VARCHAR'
             AND regexp_matches(trim(json_extract_string(body, '$.total_amount')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
       THEN round(TRY_CAST(trim(json_extract_string(body, '$.total_amount')) AS DECIMAL(38,10)), 2)::DECIMAL(12,2) END AS total_amount,
  (SELECT t FROM inst i WHERE i.doc_id = d.doc_id AND i.k = 'created_at') AS created_at,
  (SELECT t FROM inst i WHERE i.doc_id = d.doc_id AND i.k = 'updated_at') AS updated_at,
  (SELECT t FROM inst i WHERE i.doc_id = d.doc_id AND i.k = '_source_ts') AS source_ts,
  coalesce(list_sort(list_filter(json_keys(body), lambda k: k NOT IN
    ('_id', '_source_ts', 'id', 'customer_id', 'status', 'total_amount', 'created_at', 'updated_at'))), []) AS unknown_fields
FROM docs d
