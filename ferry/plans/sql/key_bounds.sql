-- Smallest and largest key and row count per extract; an empty extract has max 0.
SELECT table_name, min(id) AS min_id, coalesce(max(id), 0)::BIGINT AS max_id, count(id)::BIGINT AS row_count
FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products
      UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items
      UNION ALL SELECT 'payments', id FROM src_payments
      UNION ALL SELECT t, NULL FROM (VALUES ('customers'), ('products'), ('orders'), ('order_items'), ('payments')) v(t))
GROUP BY table_name
