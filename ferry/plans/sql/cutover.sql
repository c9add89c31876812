-- Expected result of cutover: changes applied and left, and rows present, after each phase.
WITH
{changes},
extract_rows AS (
  SELECT 'customers' AS table_name, id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') AS version FROM src_customers
  UNION ALL SELECT 'products', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_products
  UNION ALL SELECT 'orders', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_orders
  UNION ALL SELECT 'order_items', id, coalesce(created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_order_items
  UNION ALL SELECT 'payments', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_payments),
committed AS (
  SELECT topic, "partition", max(committed_offset) AS reached FROM committed_offsets
  WHERE group_id = 'replicator-main' GROUP BY ALL),
log AS (
  SELECT u.*, CASE WHEN "offset" < reached THEN 1 ELSE 2 END AS phase
  FROM usable u LEFT JOIN committed USING (topic, "partition")
  WHERE table_name IN (SELECT DISTINCT table_name FROM extract_rows)),
phases AS (SELECT unnest([0, 1, 2]) AS number, unnest(['copy', 'catch_up', 'final_drain']) AS phase),
events AS (
  SELECT number, table_name, id, -1::BIGINT AS pos, false AS is_del, version FROM extract_rows, phases
  UNION ALL SELECT number, table_name, id, "offset", op = 'd', version FROM log, phases WHERE log.phase <= number),
last_del AS (SELECT number, table_name, id, max(pos) AS d FROM events WHERE is_del GROUP BY ALL),
present AS (
  SELECT number, table_name, count(DISTINCT id) AS n FROM events e LEFT JOIN last_del l USING (number, table_name, id)
  WHERE NOT is_del AND (d IS NULL OR pos > d) GROUP BY ALL)
SELECT p.phase, t.table_name, (SELECT count(*) FROM log l WHERE l.table_name = t.table_name AND l.phase = p.number) AS applied,
       (SELECT count(*) FROM log l WHERE l.table_name = t.table_name AND l.phase > p.number) AS remaining,
       coalesce(n, 0) AS rows
FROM phases p CROSS JOIN (SELECT DISTINCT table_name FROM extract_rows) t LEFT JOIN present USING (number, table_name)
