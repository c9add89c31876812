-- Of each extract's 1,000 largest ids, those without a document.
SELECT table_name, id FROM (
  SELECT table_name, id, row_number() OVER (PARTITION BY table_name ORDER BY id DESC) AS r FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments)) s
WHERE r <= 1000 AND NOT EXISTS (SELECT 1 FROM replica_docs d WHERE d.collection = s.table_name AND d.doc_id = s.id)
