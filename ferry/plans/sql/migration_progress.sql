-- Source rows and distinct target documents per table and in total, with percent copied.
WITH s AS (SELECT table_name, count(*) AS n FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments) GROUP BY table_name),
t AS (SELECT collection AS table_name, count(DISTINCT doc_id) AS n FROM replica_docs GROUP BY collection),
per AS (SELECT coalesce(s.table_name, t.table_name) AS table_name, coalesce(s.n, 0)::BIGINT AS source_rows,
               coalesce(t.n, 0)::BIGINT AS target_rows FROM s FULL OUTER JOIN t ON s.table_name = t.table_name),
rows AS (SELECT * FROM per UNION ALL SELECT 'TOTAL', sum(source_rows)::BIGINT, sum(target_rows)::BIGINT FROM per)
SELECT table_name, source_rows, target_rows,
       CASE WHEN source_rows = 0 THEN 0.0 ELSE target_rows * 100.0 / source_rows END::DOUBLE AS percent FROM rows
