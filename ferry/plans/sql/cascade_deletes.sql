-- Customers with id mod 1000 = 7 and every order, order item and payment that cascades from them.
WITH c AS (SELECT id FROM src_customers WHERE id % 1000 = 7),
o AS (SELECT id FROM src_orders WHERE customer_id IN (SELECT id FROM c))
SELECT 'customers' AS table_name, id FROM c
UNION ALL SELECT 'orders', id FROM o
UNION ALL SELECT 'order_items', id FROM src_order_items WHERE order_id IN (SELECT id FROM o)
UNION ALL SELECT 'payments', id FROM src_payments WHERE order_id IN (SELECT id FROM o)
