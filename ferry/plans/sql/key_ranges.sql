-- Occupied 10,000-key ranges per extract with their rows.
SELECT table_name, range_lo, range_lo + 10000 AS range_hi, count(*)::BIGINT AS rows
FROM (SELECT table_name, floor(id / 10000.0)::BIGINT * 10000 AS range_lo FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments))
GROUP BY table_name, range_lo
