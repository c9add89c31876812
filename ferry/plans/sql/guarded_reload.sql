-- Expected result of guarded_reload, computed with plain SQL.
WITH extract_rows AS (
  SELECT 'customers' AS table_name, id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') AS version FROM src_customers
  UNION ALL SELECT 'products', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_products
  UNION ALL SELECT 'orders', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_orders
  UNION ALL SELECT 'order_items', id, coalesce(created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_order_items
  UNION ALL SELECT 'payments', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_payments),
docs AS (SELECT DISTINCT collection AS table_name, doc_id AS id, body FROM replica_docs),
dv AS (SELECT table_name, id, CASE WHEN json_type(body, '$._source_ts') = 'VARCHAR' THEN
    CASE WHEN regexp_matches(trim(json_extract_string(body, '$._source_ts')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
         THEN TRY_CAST(trim(json_extract_string(body, '$._source_ts')) AS TIMESTAMPTZ) END END AS version FROM docs)
SELECT x.table_name, x.id,
  CASE WHEN d.id IS NULL THEN 'inserted' WHEN d.version IS NOT NULL AND d.version <= x.version THEN 'overwritten'
       ELSE 'kept' END AS outcome
FROM extract_rows x LEFT JOIN dv d ON d.table_name = x.table_name AND d.id = x.id
