-- Extract rows against distinct documents per table.
WITH s AS (SELECT table_name, count(*) AS n FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments) GROUP BY table_name),
     t AS (SELECT collection AS table_name, count(DISTINCT doc_id) AS n FROM replica_docs GROUP BY collection)
SELECT coalesce(s.table_name, t.table_name) AS table_name, coalesce(s.n, 0)::BIGINT AS source_rows,
       coalesce(t.n, 0)::BIGINT AS target_rows, coalesce(s.n, 0) = coalesce(t.n, 0) AS passed
FROM s FULL OUTER JOIN t ON s.table_name = t.table_name
