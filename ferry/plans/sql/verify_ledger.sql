-- Per recorded range: ledger rows, complete rows, latest complete count, true extract count.
WITH keys AS (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments),
per AS (
  SELECT table_name, range_lo, range_hi, count(*)::BIGINT AS records,
         count(*) FILTER (WHERE status = 'complete')::BIGINT AS complete_records,
         first(rows_copied ORDER BY finished_at DESC, rows_copied DESC NULLS LAST) FILTER (WHERE status = 'complete') AS recorded_rows
  FROM copy_ledger GROUP BY table_name, range_lo, range_hi)
SELECT p.table_name, p.range_lo, p.range_hi, p.records, p.complete_records, p.recorded_rows,
       (SELECT count(*) FROM keys k WHERE k.table_name = p.table_name AND k.id >= p.range_lo AND k.id < p.range_hi)::BIGINT AS extract_rows,
       p.complete_records >= 1 AND coalesce(p.recorded_rows = (SELECT count(*) FROM keys k WHERE k.table_name = p.table_name
                                      AND k.id >= p.range_lo AND k.id < p.range_hi), false) AS ok
FROM per p
