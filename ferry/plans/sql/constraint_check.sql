-- Violations of the source schema's constraints per table, zero counts included.
WITH pk AS (
  SELECT 'customers' AS t, (SELECT count(*) FILTER (WHERE id IS NULL) FROM src_customers)
    + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM src_customers WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0) AS v
  UNION ALL SELECT 'products', (SELECT count(*) FILTER (WHERE id IS NULL) FROM src_products)
    + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM src_products WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0)
  UNION ALL SELECT 'orders', (SELECT count(*) FILTER (WHERE id IS NULL) FROM src_orders)
    + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM src_orders WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0)
  UNION ALL SELECT 'order_items', (SELECT count(*) FILTER (WHERE id IS NULL) FROM src_order_items)
    + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM src_order_items WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0)
  UNION ALL SELECT 'payments', (SELECT count(*) FILTER (WHERE id IS NULL) FROM src_payments)
    + coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM src_payments WHERE id IS NOT NULL GROUP BY id) WHERE n > 1), 0))
SELECT t AS table_name, 'primary_key' AS constraint_name, v::BIGINT AS violations FROM pk
UNION ALL SELECT 'customers', 'not_null', count(*) FILTER (WHERE name IS NULL OR email IS NULL) FROM src_customers
UNION ALL SELECT 'products', 'not_null', count(*) FILTER (WHERE name IS NULL OR price IS NULL) FROM src_products
UNION ALL SELECT 'orders', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM src_orders
UNION ALL SELECT 'order_items', 'not_null', count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL) FROM src_order_items
UNION ALL SELECT 'payments', 'not_null', count(*) FILTER (WHERE order_id IS NULL OR payment_method IS NULL OR amount IS NULL) FROM src_payments
UNION ALL SELECT 'customers', 'unique_email', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM src_customers WHERE email IS NOT NULL GROUP BY email) WHERE n > 1), 0)
UNION ALL SELECT 'customers', 'length', count(*) FILTER (WHERE length(name) > 100 OR length(email) > 150 OR length(phone) > 20) FROM src_customers
UNION ALL SELECT 'products', 'length', count(*) FILTER (WHERE length(name) > 200 OR length(category) > 50) FROM src_products
UNION ALL SELECT 'orders', 'length', count(*) FILTER (WHERE length(status) > 20) FROM src_orders
UNION ALL SELECT 'payments', 'length', count(*) FILTER (WHERE length(payment_method) > 20 OR length(status) > 20 OR length(transaction_ref) > 100) FROM src_payments
UNION ALL SELECT 'products', 'precision', count(*) FILTER (WHERE abs(price) >= 100000000) FROM src_products
UNION ALL SELECT 'orders', 'precision', count(*) FILTER (WHERE abs(total_amount) >= 10000000000) FROM src_orders
UNION ALL SELECT 'order_items', 'precision', count(*) FILTER (WHERE abs(unit_price) >= 100000000) FROM src_order_items
UNION ALL SELECT 'payments', 'precision', count(*) FILTER (WHERE abs(amount) >= 10000000000) FROM src_payments
UNION ALL SELECT 'orders', 'fk_customer', count(*) FROM src_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.id = o.customer_id)
UNION ALL SELECT 'order_items', 'fk_order', count(*) FROM src_order_items i WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.id = i.order_id)
UNION ALL SELECT 'order_items', 'fk_product', count(*) FROM src_order_items i WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_products p WHERE p.id = i.product_id)
UNION ALL SELECT 'payments', 'fk_order', count(*) FROM src_payments p WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.id = p.order_id)
