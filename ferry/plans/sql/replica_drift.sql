-- Expected result of replica_drift, computed with plain SQL.
WITH
{changes},
extract_rows AS (
  SELECT 'customers' AS table_name, id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') AS version FROM src_customers
  UNION ALL SELECT 'products', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_products
  UNION ALL SELECT 'orders', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_orders
  UNION ALL SELECT 'order_items', id, coalesce(created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_order_items
  UNION ALL SELECT 'payments', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_payments),
committed AS (SELECT topic, "partition", max(committed_offset) AS co FROM committed_offsets
              WHERE group_id = 'replicator-main' GROUP BY ALL),
before_stop AS (SELECT u.* FROM usable u JOIN committed c USING (topic, "partition") WHERE u."offset" < c.co),
events AS (
  SELECT table_name, id, -1::BIGINT AS pos, false AS is_del, version FROM extract_rows
  UNION ALL SELECT table_name, id, "offset", op = 'd', version FROM before_stop),
last_del AS (SELECT table_name, id, max(pos) AS d FROM events WHERE is_del GROUP BY ALL),
alive AS (
  SELECT e.* FROM events e LEFT JOIN last_del l USING (table_name, id)
  WHERE NOT e.is_del AND (l.d IS NULL OR e.pos > l.d)),
winners AS (
  SELECT table_name, id, version, CASE WHEN pos >= 0 THEN pos END AS "offset",
         row_number() OVER (PARTITION BY table_name, id ORDER BY version DESC, pos DESC) AS r
  FROM alive),
expected AS (SELECT table_name, id, version FROM winners WHERE r = 1),
docs AS (SELECT DISTINCT collection AS table_name, doc_id AS id, body FROM replica_docs),
actual AS (SELECT table_name, id,
  CASE WHEN json_type(body, '$._source_ts') = 'VARCHAR' THEN
    CASE WHEN regexp_matches(trim(json_extract_string(body, '$._source_ts')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
         THEN TRY_CAST(trim(json_extract_string(body, '$._source_ts')) AS TIMESTAMPTZ) END END AS version FROM docs)
SELECT coalesce(e.table_name, a.table_name) AS table_name, coalesce(e.id, a.id) AS id,
  CASE WHEN a.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'extra' ELSE 'version_differs' END AS kind
FROM expected e FULL OUTER JOIN actual a ON e.table_name = a.table_name AND e.id = a.id
WHERE a.id IS NULL OR e.id IS NULL OR a.version IS NULL OR a.version <> e.version
