-- Expected result of copy_from_database: what each occupied key range contributes to the copy.
WITH keys AS (
  SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products
  UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items
  UNION ALL SELECT 'payments', id FROM src_payments),
ranges AS (
  SELECT table_name, (id - ((id % 10000) + 10000) % 10000)::BIGINT AS range_lo, count(*) AS n, max(id) AS last
  FROM keys GROUP BY ALL)
SELECT table_name, range_lo, range_lo + 10000 AS range_hi, n AS rows_copied, last AS last_processed_id,
       sum(n) OVER (PARTITION BY table_name ORDER BY range_lo)::BIGINT AS records_processed
FROM ranges
