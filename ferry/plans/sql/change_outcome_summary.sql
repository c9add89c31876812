-- Expected result of change_outcome_summary, computed with plain SQL.
WITH
{changes},
extract_rows AS (
  SELECT 'customers' AS table_name, id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') AS version FROM src_customers
  UNION ALL SELECT 'products', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_products
  UNION ALL SELECT 'orders', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_orders
  UNION ALL SELECT 'order_items', id, coalesce(created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_order_items
  UNION ALL SELECT 'payments', id, coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') FROM src_payments),
log AS (SELECT * FROM usable WHERE table_name IN ('customers', 'products', 'orders', 'order_items', 'payments')),
ev AS (
  SELECT table_name, id, -1::BIGINT AS pos, false AS is_del, version FROM extract_rows
  UNION ALL SELECT table_name, id, "offset", op = 'd', version FROM log),
seg AS (SELECT *, coalesce(sum(is_del::INT) OVER (PARTITION BY table_name, id ORDER BY pos
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s FROM ev),
st AS (SELECT *,
  count(*) FILTER (WHERE NOT is_del) OVER (PARTITION BY table_name, id, s ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n,
  max(version) FILTER (WHERE NOT is_del) OVER (PARTITION BY table_name, id, s ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM seg),
outcomes AS (SELECT table_name, id,
  CASE WHEN is_del THEN CASE WHEN n > 0 THEN 'deleted' ELSE 'delete_noop' END
       WHEN n = 0 THEN 'inserted' WHEN version >= m THEN 'updated' ELSE 'stale' END AS outcome
  FROM st WHERE pos >= 0)
SELECT table_name, outcome, count(*)::BIGINT AS records, count(DISTINCT id)::BIGINT AS keys FROM outcomes GROUP BY ALL
