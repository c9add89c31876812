-- Count and key sum per bucket of 100,000 keys from the source's smallest key, on both sides.
WITH s AS (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments),
b AS (SELECT table_name, min(id) AS lo, greatest(1, ceil((max(id) - min(id)) / 100000.0))::BIGINT AS n FROM s GROUP BY table_name),
t AS (SELECT DISTINCT collection AS table_name, doc_id AS id FROM replica_docs),
sb AS (SELECT s.table_name, CASE WHEN id < lo THEN -1 WHEN id > lo + n * 100000 THEN n
                                ELSE least(floor((id - lo) / 100000.0)::BIGINT, n - 1) END AS bucket, id FROM s JOIN b USING (table_name)),
tb AS (SELECT t.table_name, CASE WHEN id < lo THEN -1 WHEN id > lo + n * 100000 THEN n
                                ELSE least(floor((id - lo) / 100000.0)::BIGINT, n - 1) END AS bucket, id FROM t JOIN b USING (table_name)),
sa AS (SELECT table_name, bucket, count(*) AS c, sum(id)::DECIMAL(38,0) AS k FROM sb GROUP BY ALL),
ta AS (SELECT table_name, bucket, count(*) AS c, sum(id)::DECIMAL(38,0) AS k FROM tb GROUP BY ALL)
SELECT coalesce(sa.table_name, ta.table_name) AS table_name, coalesce(sa.bucket, ta.bucket)::BIGINT AS bucket,
       coalesce(sa.c, 0)::BIGINT AS source_rows, coalesce(sa.k, 0)::DECIMAL(38,0) AS source_sum,
       coalesce(ta.c, 0)::BIGINT AS target_rows, coalesce(ta.k, 0)::DECIMAL(38,0) AS target_sum,
       coalesce(sa.c, 0) = coalesce(ta.c, 0) AND coalesce(sa.k, 0) = coalesce(ta.k, 0) AS passed
FROM sa FULL OUTER JOIN ta ON sa.table_name = ta.table_name AND sa.bucket = ta.bucket
