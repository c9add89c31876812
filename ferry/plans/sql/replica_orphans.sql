-- Expected result of replica_orphans, computed with plain SQL.
WITH
{changes},
ext AS (
  SELECT 'customers' AS table_name, id, NULL::BIGINT AS fk1, NULL::BIGINT AS fk2,
         coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') AS version FROM src_customers
  UNION ALL SELECT 'products', id, NULL, NULL, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_products
  UNION ALL SELECT 'orders', id, customer_id, NULL, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_orders
  UNION ALL SELECT 'order_items', id, order_id, product_id, coalesce(created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_order_items
  UNION ALL SELECT 'payments', id, order_id, NULL, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_payments),
events AS (
  SELECT table_name, id, fk1, fk2, version, -1::BIGINT AS pos, false AS is_del FROM ext
  UNION ALL
  SELECT table_name, id,
         CASE table_name WHEN 'orders' THEN TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) WHEN 'order_items' THEN TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT)
                         WHEN 'payments' THEN TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) END,
         CASE table_name WHEN 'order_items' THEN TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) END,
         version, "offset", op = 'd'
  FROM usable WHERE table_name IN ('customers', 'products', 'orders', 'order_items', 'payments')),
last_del AS (SELECT table_name, id, max(pos) AS d FROM events WHERE is_del GROUP BY ALL),
alive AS (SELECT e.* FROM events e LEFT JOIN last_del l USING (table_name, id) WHERE NOT e.is_del AND (l.d IS NULL OR e.pos > l.d)),
winners AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY version DESC, pos DESC) AS r FROM alive) WHERE r = 1),
links(child, col, slot, parent) AS (VALUES ('orders', 'customer_id', 1, 'customers'), ('order_items', 'order_id', 1, 'orders'),
                                         ('order_items', 'product_id', 2, 'products'), ('payments', 'order_id', 1, 'orders')),
refs AS (SELECT w.table_name, w.id, l.col AS column_name, CASE l.slot WHEN 1 THEN w.fk1 ELSE w.fk2 END AS parent_id, l.parent
         FROM winners w JOIN links l ON l.child = w.table_name)
SELECT table_name, id, column_name, parent_id FROM refs r
WHERE parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM winners p WHERE p.table_name = r.parent AND p.id = r.parent_id)
