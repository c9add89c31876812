-- Copy progress per table from the ledger, plus a TOTAL row.
WITH keys AS (
  SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products
  UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items
  UNION ALL SELECT 'payments', id FROM src_payments),
tables AS (SELECT t AS table_name FROM (VALUES ('customers'), ('products'), ('orders'), ('order_items'), ('payments')) v(t)),
ranges AS (SELECT table_name, floor(id / 10000.0)::BIGINT * 10000 AS range_lo FROM keys GROUP BY ALL),
latest AS (
  SELECT table_name, range_lo, range_hi,
         first(rows_copied ORDER BY finished_at DESC, rows_copied DESC NULLS LAST) AS recorded_rows
  FROM copy_ledger WHERE status = 'complete' GROUP BY ALL),
done AS (SELECT r.table_name, count(*) AS done, sum(l.recorded_rows) AS rows FROM ranges r
         JOIN latest l ON l.table_name = r.table_name AND l.range_lo = r.range_lo AND l.range_hi = r.range_lo + 10000
         GROUP BY r.table_name),
per AS (
  SELECT t.table_name,
         (SELECT count(*) FROM ranges r WHERE r.table_name = t.table_name) AS ranges,
         coalesce(d.done, 0) AS done, coalesce(d.rows, 0) AS rows,
         (SELECT count(*) FROM keys k WHERE k.table_name = t.table_name) AS source_rows,
         (SELECT count(*) FROM copy_ledger l WHERE l.table_name = t.table_name) AS ledger_rows,
         (SELECT min(finished_at) FROM copy_ledger l WHERE l.table_name = t.table_name) AS t0,
         (SELECT max(finished_at) FROM copy_ledger l WHERE l.table_name = t.table_name) AS t1
  FROM tables t LEFT JOIN done d USING (table_name)),
rows AS (
  SELECT table_name, CASE WHEN done = ranges THEN 'COMPLETE' WHEN ledger_rows > 0 THEN 'IN_PROGRESS' ELSE 'PENDING' END AS status,
         ranges, done, rows, source_rows, t0, t1 FROM per
  UNION ALL
  SELECT 'TOTAL', NULL, sum(ranges), sum(done), sum(rows), sum(source_rows),
         (SELECT min(finished_at) FROM copy_ledger), (SELECT max(finished_at) FROM copy_ledger) FROM per)
SELECT table_name, status, ranges::BIGINT AS ranges, done::BIGINT AS done, rows::BIGINT AS rows,
       source_rows::BIGINT AS source_rows,
       CASE WHEN source_rows = 0 THEN 100.0 ELSE rows * 100.0 / source_rows END::DOUBLE AS percent,
       coalesce(epoch_us(t1) - epoch_us(t0), 0) / 1e6 AS seconds,
       CASE WHEN coalesce(epoch_us(t1) - epoch_us(t0), 0) <> 0 THEN rows / ((epoch_us(t1) - epoch_us(t0)) / 1e6) END::DOUBLE AS rows_per_sec
FROM rows
