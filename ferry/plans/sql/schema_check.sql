-- Per collection of the source tables: presence, nulls and wrong JSON types of every field.
WITH declared(table_name, field_name, kind) AS (VALUES
  ('customers', 'name', 'text'), ('customers', 'email', 'text'), ('customers', 'phone', 'text'),
  ('customers', 'created_at', 'time'), ('customers', 'updated_at', 'time'),
  ('products', 'name', 'text'), ('products', 'category', 'text'), ('products', 'price', 'money'),
  ('products', 'stock', 'int'), ('products', 'created_at', 'time'), ('products', 'updated_at', 'time'),
  ('orders', 'customer_id', 'int'), ('orders', 'status', 'text'), ('orders', 'total_amount', 'money'),
  ('orders', 'created_at', 'time'), ('orders', 'updated_at', 'time'),
  ('order_items', 'order_id', 'int'), ('order_items', 'product_id', 'int'), ('order_items', 'quantity', 'int'),
  ('order_items', 'unit_price', 'money'), ('order_items', 'created_at', 'time'),
  ('payments', 'order_id', 'int'), ('payments', 'payment_method', 'text'), ('payments', 'amount', 'money'),
  ('payments', 'status', 'text'), ('payments', 'transaction_ref', 'text'), ('payments', 'created_at', 'time'),
  ('payments', 'updated_at', 'time')),
kinds AS (SELECT * FROM declared UNION ALL SELECT t, 'id', 'int' FROM (VALUES ('customers'), ('products'),
          ('orders'), ('order_items'), ('payments')) v(t)),
docs AS (SELECT DISTINCT collection, doc_id, body FROM replica_docs
         WHERE collection IN ('customers', 'products', 'orders', 'order_items', 'payments')),
fields AS (
  SELECT collection AS table_name, k AS field_name, json_type(body, '$."' || k || '"') AS t,
         json_extract_string(body, '$."' || k || '"') AS s
  FROM docs, unnest(json_keys(body)) AS u(k) WHERE k NOT IN ('_id', '_source_ts')),
checked AS (
  SELECT f.table_name, f.field_name, f.t = 'NULL' AS is_null,
         CASE k.kind WHEN 'int' THEN f.t IN ('BIGINT', 'UBIGINT')
                     WHEN 'money' THEN f.t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     WHEN 'text' THEN f.t = 'VARCHAR'
                     WHEN 'time' THEN f.t = 'VARCHAR'
                       AND regexp_matches(trim(f.s), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                       AND TRY_CAST(trim(f.s) AS TIMESTAMPTZ) IS NOT NULL
                     ELSE true END AS ok
  FROM fields f LEFT JOIN kinds k USING (table_name, field_name)),
seen AS (
  SELECT table_name, field_name, count(*) AS present_docs, count(*) FILTER (WHERE is_null) AS null_docs,
         count(*) FILTER (WHERE NOT is_null AND NOT ok) AS wrong_type_docs FROM checked GROUP BY ALL)
SELECT coalesce(d.table_name, s.table_name) AS table_name, coalesce(d.field_name, s.field_name) AS field_name,
       EXISTS (SELECT 1 FROM kinds k WHERE k.table_name = coalesce(d.table_name, s.table_name)
               AND k.field_name = coalesce(d.field_name, s.field_name)) AS known,
       coalesce(s.present_docs, 0)::BIGINT AS present_docs, coalesce(s.null_docs, 0)::BIGINT AS null_docs,
       coalesce(s.wrong_type_docs, 0)::BIGINT AS wrong_type_docs
FROM declared d FULL OUTER JOIN seen s ON d.table_name = s.table_name AND d.field_name = s.field_name
