-- Expected result of row_hash_check: keys whose whole row differs, compared column by column.
WITH docs AS (SELECT DISTINCT collection, doc_id, body FROM replica_docs),
src AS (SELECT 'customers' AS table_name, id FROM src_customers UNION ALL SELECT 'products' AS table_name, id FROM src_products UNION ALL SELECT 'orders' AS table_name, id FROM src_orders UNION ALL SELECT 'order_items' AS table_name, id FROM src_order_items UNION ALL SELECT 'payments' AS table_name, id FROM src_payments),
changed AS (
  SELECT 'customers' AS table_name, s.id FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."name" IS NULL THEN (json_exists(d.body, '$."name"')) AND (json_type(d.body, '$."name"') = 'NULL') ELSE (json_exists(d.body, '$."name"')) AND NOT (json_type(d.body, '$."name"') = 'NULL') AND coalesce(s."name" = (CASE WHEN json_type(d.body, '$."name"') = 'VARCHAR' THEN json_extract_string(d.body, '$."name"') END), false) END)
  UNION ALL SELECT 'customers' AS table_name, s.id FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."email" IS NULL THEN (json_exists(d.body, '$."email"')) AND (json_type(d.body, '$."email"') = 'NULL') ELSE (json_exists(d.body, '$."email"')) AND NOT (json_type(d.body, '$."email"') = 'NULL') AND coalesce(s."email" = (CASE WHEN json_type(d.body, '$."email"') = 'VARCHAR' THEN json_extract_string(d.body, '$."email"') END), false) END)
  UNION ALL SELECT 'customers' AS table_name, s.id FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."phone" IS NULL THEN (json_exists(d.body, '$."phone"')) AND (json_type(d.body, '$."phone"') = 'NULL') ELSE (json_exists(d.body, '$."phone"')) AND NOT (json_type(d.body, '$."phone"') = 'NULL') AND coalesce(s."phone" = (CASE WHEN json_type(d.body, '$."phone"') = 'VARCHAR' THEN json_extract_string(d.body, '$."phone"') END), false) END)
  UNION ALL SELECT 'customers' AS table_name, s.id FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE (json_exists(d.body, '$."created_at"')) AND NOT (json_type(d.body, '$."created_at"') = 'NULL') AND coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END)
  UNION ALL SELECT 'customers' AS table_name, s.id FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."updated_at" IS NULL THEN (json_exists(d.body, '$."updated_at"')) AND (json_type(d.body, '$."updated_at"') = 'NULL') ELSE (json_exists(d.body, '$."updated_at"')) AND NOT (json_type(d.body, '$."updated_at"') = 'NULL') AND coalesce(s."updated_at" = (CASE WHEN json_type(d.body, '$."updated_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."updated_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."updated_at"')) AS TIMESTAMPTZ) END), false) END)
  UNION ALL SELECT 'products' AS table_name, s.id FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."name" IS NULL THEN (json_exists(d.body, '$."name"')) AND (json_type(d.body, '$."name"') = 'NULL') ELSE (json_exists(d.body, '$."name"')) AND NOT (json_type(d.body, '$."name"') = 'NULL') AND coalesce(s."name" = (CASE WHEN json_type(d.body, '$."name"') = 'VARCHAR' THEN json_extract_string(d.body, '$."name"') END), false) END)
  UNION ALL SELECT 'products' AS table_name, s.id FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."category" IS NULL THEN (json_exists(d.body, '$."category"')) AND (json_type(d.body, '$."category"') = 'NULL') ELSE (json_exists(d.body, '$."category"')) AND NOT (json_type(d.body, '$."category"') = 'NULL') AND coalesce(s."category" = (CASE WHEN json_type(d.body, '$."category"') = 'VARCHAR' THEN json_extract_string(d.body, '$."category"') END), false) END)
  UNION ALL SELECT 'products' AS table_name, s.id FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."price" IS NULL THEN (json_exists(d.body, '$."price"')) AND (json_type(d.body, '$."price"') = 'NULL') ELSE (json_exists(d.body, '$."price"')) AND NOT (json_type(d.body, '$."price"') = 'NULL') AND coalesce(s."price"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."price"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."price"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."price"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'products' AS table_name, s.id FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."stock" IS NULL THEN (json_exists(d.body, '$."stock"')) AND (json_type(d.body, '$."stock"') = 'NULL') ELSE (json_exists(d.body, '$."stock"')) AND NOT (json_type(d.body, '$."stock"') = 'NULL') AND coalesce(s."stock"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."stock"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."stock"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."stock"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."stock"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'products' AS table_name, s.id FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE (json_exists(d.body, '$."created_at"')) AND NOT (json_type(d.body, '$."created_at"') = 'NULL') AND coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END)
  UNION ALL SELECT 'products' AS table_name, s.id FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."updated_at" IS NULL THEN (json_exists(d.body, '$."updated_at"')) AND (json_type(d.body, '$."updated_at"') = 'NULL') ELSE (json_exists(d.body, '$."updated_at"')) AND NOT (json_type(d.body, '$."updated_at"') = 'NULL') AND coalesce(s."updated_at" = (CASE WHEN json_type(d.body, '$."updated_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."updated_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."updated_at"')) AS TIMESTAMPTZ) END), false) END)
  UNION ALL SELECT 'orders' AS table_name, s.id FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."customer_id" IS NULL THEN (json_exists(d.body, '$."customer_id"')) AND (json_type(d.body, '$."customer_id"') = 'NULL') ELSE (json_exists(d.body, '$."customer_id"')) AND NOT (json_type(d.body, '$."customer_id"') = 'NULL') AND coalesce(s."customer_id"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."customer_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."customer_id"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."customer_id"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."customer_id"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'orders' AS table_name, s.id FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."status" IS NULL THEN (json_exists(d.body, '$."status"')) AND (json_type(d.body, '$."status"') = 'NULL') ELSE (json_exists(d.body, '$."status"')) AND NOT (json_type(d.body, '$."status"') = 'NULL') AND coalesce(s."status" = (CASE WHEN json_type(d.body, '$."status"') = 'VARCHAR' THEN json_extract_string(d.body, '$."status"') END), false) END)
  UNION ALL SELECT 'orders' AS table_name, s.id FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."total_amount" IS NULL THEN (json_exists(d.body, '$."total_amount"')) AND (json_type(d.body, '$."total_amount"') = 'NULL') ELSE (json_exists(d.body, '$."total_amount"')) AND NOT (json_type(d.body, '$."total_amount"') = 'NULL') AND coalesce(s."total_amount"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."total_amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."total_amount"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."total_amount"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."total_amount"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'orders' AS table_name, s.id FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE (json_exists(d.body, '$."created_at"')) AND NOT (json_type(d.body, '$."created_at"') = 'NULL') AND coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END)
  UNION ALL SELECT 'orders' AS table_name, s.id FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."updated_at" IS NULL THEN (json_exists(d.body, '$."updated_at"')) AND (json_type(d.body, '$."updated_at"') = 'NULL') ELSE (json_exists(d.body, '$."updated_at"')) AND NOT (json_type(d.body, '$."updated_at"') = 'NULL') AND coalesce(s."updated_at" = (CASE WHEN json_type(d.body, '$."updated_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."updated_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."updated_at"')) AS TIMESTAMPTZ) END), false) END)
  UNION ALL SELECT 'order_items' AS table_name, s.id FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."order_id" IS NULL THEN (json_exists(d.body, '$."order_id"')) AND (json_type(d.body, '$."order_id"') = 'NULL') ELSE (json_exists(d.body, '$."order_id"')) AND NOT (json_type(d.body, '$."order_id"') = 'NULL') AND coalesce(s."order_id"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."order_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."order_id"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."order_id"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."order_id"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'order_items' AS table_name, s.id FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."product_id" IS NULL THEN (json_exists(d.body, '$."product_id"')) AND (json_type(d.body, '$."product_id"') = 'NULL') ELSE (json_exists(d.body, '$."product_id"')) AND NOT (json_type(d.body, '$."product_id"') = 'NULL') AND coalesce(s."product_id"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."product_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."product_id"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."product_id"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."product_id"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'order_items' AS table_name, s.id FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."quantity" IS NULL THEN (json_exists(d.body, '$."quantity"')) AND (json_type(d.body, '$."quantity"') = 'NULL') ELSE (json_exists(d.body, '$."quantity"')) AND NOT (json_type(d.body, '$."quantity"') = 'NULL') AND coalesce(s."quantity"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."quantity"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."quantity"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."quantity"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."quantity"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'order_items' AS table_name, s.id FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."unit_price" IS NULL THEN (json_exists(d.body, '$."unit_price"')) AND (json_type(d.body, '$."unit_price"') = 'NULL') ELSE (json_exists(d.body, '$."unit_price"')) AND NOT (json_type(d.body, '$."unit_price"') = 'NULL') AND coalesce(s."unit_price"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."unit_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."unit_price"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."unit_price"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."unit_price"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'order_items' AS table_name, s.id FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE (json_exists(d.body, '$."created_at"')) AND NOT (json_type(d.body, '$."created_at"') = 'NULL') AND coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END)
  UNION ALL SELECT 'payments' AS table_name, s.id FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."order_id" IS NULL THEN (json_exists(d.body, '$."order_id"')) AND (json_type(d.body, '$."order_id"') = 'NULL') ELSE (json_exists(d.body, '$."order_id"')) AND NOT (json_type(d.body, '$."order_id"') = 'NULL') AND coalesce(s."order_id"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."order_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."order_id"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."order_id"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."order_id"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'payments' AS table_name, s.id FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."payment_method" IS NULL THEN (json_exists(d.body, '$."payment_method"')) AND (json_type(d.body, '$."payment_method"') = 'NULL') ELSE (json_exists(d.body, '$."payment_method"')) AND NOT (json_type(d.body, '$."payment_method"') = 'NULL') AND coalesce(s."payment_method" = (CASE WHEN json_type(d.body, '$."payment_method"') = 'VARCHAR' THEN json_extract_string(d.body, '$."payment_method"') END), false) END)
  UNION ALL SELECT 'payments' AS table_name, s.id FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."amount" IS NULL THEN (json_exists(d.body, '$."amount"')) AND (json_type(d.body, '$."amount"') = 'NULL') ELSE (json_exists(d.body, '$."amount"')) AND NOT (json_type(d.body, '$."amount"') = 'NULL') AND coalesce(s."amount"::DECIMAL(38,2) = (CASE WHEN json_type(d.body, '$."amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."amount"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."amount"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."amount"')) AS DECIMAL(38,10)), 2) END), false) END)
  UNION ALL SELECT 'payments' AS table_name, s.id FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."status" IS NULL THEN (json_exists(d.body, '$."status"')) AND (json_type(d.body, '$."status"') = 'NULL') ELSE (json_exists(d.body, '$."status"')) AND NOT (json_type(d.body, '$."status"') = 'NULL') AND coalesce(s."status" = (CASE WHEN json_type(d.body, '$."status"') = 'VARCHAR' THEN json_extract_string(d.body, '$."status"') END), false) END)
  UNION ALL SELECT 'payments' AS table_name, s.id FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."transaction_ref" IS NULL THEN (json_exists(d.body, '$."transaction_ref"')) AND (json_type(d.body, '$."transaction_ref"') = 'NULL') ELSE (json_exists(d.body, '$."transaction_ref"')) AND NOT (json_type(d.body, '$."transaction_ref"') = 'NULL') AND coalesce(s."transaction_ref" = (CASE WHEN json_type(d.body, '$."transaction_ref"') = 'VARCHAR' THEN json_extract_string(d.body, '$."transaction_ref"') END), false) END)
  UNION ALL SELECT 'payments' AS table_name, s.id FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE (json_exists(d.body, '$."created_at"')) AND NOT (json_type(d.body, '$."created_at"') = 'NULL') AND coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END)
  UNION ALL SELECT 'payments' AS table_name, s.id FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id WHERE NOT (CASE WHEN s."updated_at" IS NULL THEN (json_exists(d.body, '$."updated_at"')) AND (json_type(d.body, '$."updated_at"') = 'NULL') ELSE (json_exists(d.body, '$."updated_at"')) AND NOT (json_type(d.body, '$."updated_at"') = 'NULL') AND coalesce(s."updated_at" = (CASE WHEN json_type(d.body, '$."updated_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."updated_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."updated_at"')) AS TIMESTAMPTZ) END), false) END))
SELECT table_name, id, 'missing' AS kind FROM src s WHERE NOT EXISTS (SELECT 1 FROM docs d WHERE d.collection = s.table_name AND d.doc_id = s.id)
UNION ALL SELECT collection, doc_id, 'extra' FROM docs d WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.table_name = d.collection AND s.id = d.doc_id)
UNION ALL SELECT DISTINCT table_name, id, 'changed' FROM changed
