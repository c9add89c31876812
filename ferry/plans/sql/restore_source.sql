-- What becomes of each target document when the source tables are rebuilt under the source's constraints.
WITH declared(table_name, field_name, kind, required, longest, digits) AS (VALUES
  ('customers', 'name', 'text', true, 100, NULL), ('customers', 'email', 'text', true, 150, NULL), ('customers', 'phone', 'text', false, 20, NULL),
  ('customers', 'created_at', 'time', false, NULL, NULL), ('customers', 'updated_at', 'time', false, NULL, NULL),
  ('products', 'name', 'text', true, 200, NULL), ('products', 'category', 'text', false, 50, NULL), ('products', 'price', 'money', true, NULL, 8),
  ('products', 'stock', 'int', false, NULL, NULL), ('products', 'created_at', 'time', false, NULL, NULL), ('products', 'updated_at', 'time', false, NULL, NULL),
  ('orders', 'customer_id', 'int', true, NULL, NULL), ('orders', 'status', 'text', false, 20, NULL), ('orders', 'total_amount', 'money', false, NULL, 10),
  ('orders', 'created_at', 'time', false, NULL, NULL), ('orders', 'updated_at', 'time', false, NULL, NULL),
  ('order_items', 'order_id', 'int', true, NULL, NULL), ('order_items', 'product_id', 'int', true, NULL, NULL), ('order_items', 'quantity', 'int', true, NULL, NULL),
  ('order_items', 'unit_price', 'money', true, NULL, 8), ('order_items', 'created_at', 'time', false, NULL, NULL),
  ('payments', 'order_id', 'int', true, NULL, NULL), ('payments', 'payment_method', 'text', true, 20, NULL), ('payments', 'amount', 'money', true, NULL, 10),
  ('payments', 'status', 'text', false, 20, NULL), ('payments', 'transaction_ref', 'text', false, 100, NULL),
  ('payments', 'created_at', 'time', false, NULL, NULL), ('payments', 'updated_at', 'time', false, NULL, NULL)),
docs AS (
  SELECT DISTINCT collection AS table_name, doc_id AS id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body
  FROM replica_docs WHERE collection IN (SELECT table_name FROM declared)),
fields AS (
  SELECT d.id, c.*, json_type(body, '$.' || field_name) AS t, json_extract_string(body, '$.' || field_name) AS s
  FROM docs d JOIN declared c USING (table_name) WHERE body IS NOT NULL),
checked AS (
  SELECT table_name, id, required AND coalesce(t, 'NULL') = 'NULL' AS missing,
         coalesce(t, 'NULL') <> 'NULL' AND NOT CASE kind
           WHEN 'int' THEN t IN ('BIGINT', 'UBIGINT') WHEN 'text' THEN t = 'VARCHAR'
           WHEN 'money' THEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR t = 'VARCHAR' AND regexp_matches(trim(s), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
           ELSE t = 'VARCHAR' AND regexp_matches(trim(s), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                AND TRY_CAST(trim(s) AS TIMESTAMPTZ) IS NOT NULL END AS bad,
         coalesce(length(s) > longest, false)
           OR coalesce(kind = 'money' AND abs(round(TRY_CAST(trim(s) AS DECIMAL(38,10)), 2)) >= power(10, digits), false) AS long
  FROM fields),
judged AS (
  SELECT d.table_name, d.id, d.body,
         CASE WHEN d.body IS NULL OR bool_or(bad) THEN 'bad_value' WHEN bool_or(missing) THEN 'missing_value' WHEN bool_or(long) THEN 'too_long' END AS outcome
  FROM docs d LEFT JOIN checked c ON c.table_name = d.table_name AND c.id = d.id GROUP BY d.table_name, d.id, d.body),
links AS (
  SELECT table_name, id, outcome, json_extract_string(body, '$.email') AS email, TRY_CAST(json_extract_string(body, '$.customer_id') AS BIGINT) AS customer_id,
         TRY_CAST(json_extract_string(body, '$.order_id') AS BIGINT) AS order_id, TRY_CAST(json_extract_string(body, '$.product_id') AS BIGINT) AS product_id
  FROM judged),
firsts AS (SELECT email, min(id) AS id FROM links WHERE table_name = 'customers' AND outcome IS NULL GROUP BY email),
customers AS (
  SELECT l.id, coalesce(outcome, CASE WHEN f.id IS NULL THEN 'duplicate_email' ELSE 'loaded' END) AS outcome
  FROM links l LEFT JOIN firsts f USING (id) WHERE table_name = 'customers'),
products AS (SELECT id, coalesce(outcome, 'loaded') AS outcome FROM links WHERE table_name = 'products'),
orders AS (
  SELECT id, coalesce(outcome, CASE WHEN customer_id IN (SELECT id FROM customers WHERE outcome = 'loaded') THEN 'loaded' ELSE 'missing_parent' END) AS outcome
  FROM links WHERE table_name = 'orders'),
parts AS (
  SELECT table_name, id, coalesce(outcome, CASE
    WHEN order_id IN (SELECT id FROM orders WHERE outcome = 'loaded')
     AND (table_name = 'payments' OR product_id IN (SELECT id FROM products WHERE outcome = 'loaded')) THEN 'loaded' ELSE 'missing_parent' END) AS outcome
  FROM links WHERE table_name IN ('order_items', 'payments'))
SELECT 'customers' AS table_name, id, outcome FROM customers UNION ALL SELECT 'products', id, outcome FROM products
UNION ALL SELECT 'orders', id, outcome FROM orders UNION ALL SELECT table_name, id, outcome FROM parts
