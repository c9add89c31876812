-- Child rows whose non-null foreign key matches no parent row.
SELECT 'orders' AS table_name, id, 'customer_id' AS column_name, customer_id AS parent_id FROM src_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.id = o.customer_id)
UNION ALL
SELECT 'order_items', id, 'order_id', order_id FROM src_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.id = i.order_id)
UNION ALL
SELECT 'order_items', id, 'product_id', product_id FROM src_order_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_products p WHERE p.id = i.product_id)
UNION ALL
SELECT 'payments', id, 'order_id', order_id FROM src_payments p
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.id = p.order_id)
