-- Of each collection's 1,000 largest distinct doc ids, those without an extract row.
SELECT table_name, id FROM (
  SELECT collection AS table_name, doc_id AS id, row_number() OVER (PARTITION BY collection ORDER BY doc_id DESC) AS r
  FROM (SELECT DISTINCT collection, doc_id FROM replica_docs)) t
WHERE r <= 1000 AND NOT EXISTS (SELECT 1 FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments) s WHERE s.table_name = t.table_name AND s.id = t.id)
