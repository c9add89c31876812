-- Every distinct document key without an extract row.
SELECT DISTINCT collection AS table_name, doc_id AS id FROM replica_docs d
WHERE NOT EXISTS (SELECT 1 FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments) s WHERE s.table_name = d.collection AND s.id = d.doc_id)
