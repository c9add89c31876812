-- 1,000 hash-sampled keys per table and how many the target holds.
WITH sample AS (
  SELECT table_name, id FROM (
    SELECT table_name, id, row_number() OVER (PARTITION BY table_name
           ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR), 1, 15))::BIGINT, id) AS r FROM (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products', id FROM src_products UNION ALL SELECT 'orders', id FROM src_orders UNION ALL SELECT 'order_items', id FROM src_order_items UNION ALL SELECT 'payments', id FROM src_payments))
  WHERE r <= 1000)
SELECT table_name, count(*)::BIGINT AS sampled,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM replica_docs d WHERE d.collection = s.table_name AND d.doc_id = s.id))::BIGINT AS found,
       count(*) = count(*) FILTER (WHERE EXISTS (SELECT 1 FROM replica_docs d WHERE d.collection = s.table_name AND d.doc_id = s.id)) AS passed
FROM sample s GROUP BY table_name
