-- The 1,000 largest ids per extract, rank 1 for the largest.
SELECT table_name, id, rank FROM (
  SELECT table_name, id, (row_number() OVER (PARTITION BY table_name ORDER BY id DESC))::INTEGER AS rank FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments))
WHERE rank <= 1000
