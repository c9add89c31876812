-- Per key the version that holds after the whole log, with its log offset (null for an extract row).
extract_rows AS (
  SELECT 'customers' AS table_name, id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') AS version FROM src_customers
  UNION ALL SELECT 'products', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_products
  UNION ALL SELECT 'orders', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_orders
  UNION ALL SELECT 'order_items', id, coalesce(created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_order_items
  UNION ALL SELECT 'payments', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_payments),
events AS (
  SELECT table_name, id, -1::BIGINT AS pos, false AS is_del, version FROM extract_rows
  UNION ALL SELECT table_name, id, "offset", op = 'd', version FROM usable),
last_del AS (SELECT table_name, id, max(pos) AS d FROM events WHERE is_del GROUP BY ALL),
alive AS (
  SELECT e.* FROM events e LEFT JOIN last_del l USING (table_name, id)
  WHERE NOT e.is_del AND (l.d IS NULL OR e.pos > l.d)),
winners AS (
  SELECT table_name, id, version, CASE WHEN pos >= 0 THEN pos END AS "offset",
         row_number() OVER (PARTITION BY table_name, id ORDER BY version DESC, pos DESC) AS r
  FROM alive)
