-- Expected result of compare_rows: every differing source column, with plain SQL.
WITH docs AS (SELECT DISTINCT collection, doc_id, body FROM replica_docs),
cells AS (
  SELECT 'customers' AS table_name, s.id, 'name' AS column_name, s."name" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."name"')) THEN '<absent>' WHEN (json_type(d.body, '$."name"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."name"') END AS target_value, NOT (CASE WHEN s."name" IS NULL THEN (json_exists(d.body, '$."name"')) AND (json_type(d.body, '$."name"') = 'NULL') ELSE coalesce(s."name" = (CASE WHEN json_type(d.body, '$."name"') = 'VARCHAR' THEN json_extract_string(d.body, '$."name"') END), false) END) AS differs FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id
  UNION ALL SELECT 'customers' AS table_name, s.id, 'email' AS column_name, s."email" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."email"')) THEN '<absent>' WHEN (json_type(d.body, '$."email"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."email"') END AS target_value, NOT (CASE WHEN s."email" IS NULL THEN (json_exists(d.body, '$."email"')) AND (json_type(d.body, '$."email"') = 'NULL') ELSE coalesce(s."email" = (CASE WHEN json_type(d.body, '$."email"') = 'VARCHAR' THEN json_extract_string(d.body, '$."email"') END), false) END) AS differs FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id
  UNION ALL SELECT 'customers' AS table_name, s.id, 'phone' AS column_name, s."phone" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."phone"')) THEN '<absent>' WHEN (json_type(d.body, '$."phone"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."phone"') END AS target_value, NOT (CASE WHEN s."phone" IS NULL THEN (json_exists(d.body, '$."phone"')) AND (json_type(d.body, '$."phone"') = 'NULL') ELSE coalesce(s."phone" = (CASE WHEN json_type(d.body, '$."phone"') = 'VARCHAR' THEN json_extract_string(d.body, '$."phone"') END), false) END) AS differs FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id
  UNION ALL SELECT 'customers' AS table_name, s.id, 'created_at' AS column_name, strftime(s."created_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."created_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."created_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."created_at"') END AS target_value, NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id
  UNION ALL SELECT 'customers' AS table_name, s.id, 'updated_at' AS column_name, strftime(s."updated_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."updated_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."updated_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."updated_at"') END AS target_value, NOT (CASE WHEN s."updated_at" IS NULL THEN (json_exists(d.body, '$."updated_at"')) AND (json_type(d.body, '$."updated_at"') = 'NULL') ELSE coalesce(s."updated_at" = (CASE WHEN json_type(d.body, '$."updated_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."updated_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."updated_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_customers s JOIN docs d ON d.collection = 'customers' AND d.doc_id = s.id
  UNION ALL SELECT 'products' AS table_name, s.id, 'name' AS column_name, s."name" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."name"')) THEN '<absent>' WHEN (json_type(d.body, '$."name"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."name"') END AS target_value, NOT (CASE WHEN s."name" IS NULL THEN (json_exists(d.body, '$."name"')) AND (json_type(d.body, '$."name"') = 'NULL') ELSE coalesce(s."name" = (CASE WHEN json_type(d.body, '$."name"') = 'VARCHAR' THEN json_extract_string(d.body, '$."name"') END), false) END) AS differs FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id
  UNION ALL SELECT 'products' AS table_name, s.id, 'category' AS column_name, s."category" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."category"')) THEN '<absent>' WHEN (json_type(d.body, '$."category"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."category"') END AS target_value, NOT (CASE WHEN s."category" IS NULL THEN (json_exists(d.body, '$."category"')) AND (json_type(d.body, '$."category"') = 'NULL') ELSE coalesce(s."category" = (CASE WHEN json_type(d.body, '$."category"') = 'VARCHAR' THEN json_extract_string(d.body, '$."category"') END), false) END) AS differs FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id
  UNION ALL SELECT 'products' AS table_name, s.id, 'price' AS column_name, CAST(s."price" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."price"')) THEN '<absent>' WHEN (json_type(d.body, '$."price"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."price"') END AS target_value, NOT (CASE WHEN s."price" IS NULL THEN (json_exists(d.body, '$."price"')) AND (json_type(d.body, '$."price"') = 'NULL') ELSE coalesce(abs(s."price"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."price"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."price"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."price"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id
  UNION ALL SELECT 'products' AS table_name, s.id, 'stock' AS column_name, CAST(s."stock" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."stock"')) THEN '<absent>' WHEN (json_type(d.body, '$."stock"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."stock"') END AS target_value, NOT (CASE WHEN s."stock" IS NULL THEN (json_exists(d.body, '$."stock"')) AND (json_type(d.body, '$."stock"') = 'NULL') ELSE coalesce(abs(s."stock"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."stock"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."stock"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."stock"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."stock"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id
  UNION ALL SELECT 'products' AS table_name, s.id, 'created_at' AS column_name, strftime(s."created_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."created_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."created_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."created_at"') END AS target_value, NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id
  UNION ALL SELECT 'products' AS table_name, s.id, 'updated_at' AS column_name, strftime(s."updated_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."updated_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."updated_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."updated_at"') END AS target_value, NOT (CASE WHEN s."updated_at" IS NULL THEN (json_exists(d.body, '$."updated_at"')) AND (json_type(d.body, '$."updated_at"') = 'NULL') ELSE coalesce(s."updated_at" = (CASE WHEN json_type(d.body, '$."updated_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."updated_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."updated_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_products s JOIN docs d ON d.collection = 'products' AND d.doc_id = s.id
  UNION ALL SELECT 'orders' AS table_name, s.id, 'customer_id' AS column_name, CAST(s."customer_id" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."customer_id"')) THEN '<absent>' WHEN (json_type(d.body, '$."customer_id"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."customer_id"') END AS target_value, NOT (CASE WHEN s."customer_id" IS NULL THEN (json_exists(d.body, '$."customer_id"')) AND (json_type(d.body, '$."customer_id"') = 'NULL') ELSE coalesce(abs(s."customer_id"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."customer_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."customer_id"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."customer_id"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."customer_id"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id
  UNION ALL SELECT 'orders' AS table_name, s.id, 'status' AS column_name, s."status" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."status"')) THEN '<absent>' WHEN (json_type(d.body, '$."status"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."status"') END AS target_value, NOT (CASE WHEN s."status" IS NULL THEN (json_exists(d.body, '$."status"')) AND (json_type(d.body, '$."status"') = 'NULL') ELSE coalesce(s."status" = (CASE WHEN json_type(d.body, '$."status"') = 'VARCHAR' THEN json_extract_string(d.body, '$."status"') END), false) END) AS differs FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id
  UNION ALL SELECT 'orders' AS table_name, s.id, 'total_amount' AS column_name, CAST(s."total_amount" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."total_amount"')) THEN '<absent>' WHEN (json_type(d.body, '$."total_amount"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."total_amount"') END AS target_value, NOT (CASE WHEN s."total_amount" IS NULL THEN (json_exists(d.body, '$."total_amount"')) AND (json_type(d.body, '$."total_amount"') = 'NULL') ELSE coalesce(abs(s."total_amount"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."total_amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."total_amount"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."total_amount"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."total_amount"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id
  UNION ALL SELECT 'orders' AS table_name, s.id, 'created_at' AS column_name, strftime(s."created_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."created_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."created_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."created_at"') END AS target_value, NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id
  UNION ALL SELECT 'orders' AS table_name, s.id, 'updated_at' AS column_name, strftime(s."updated_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."updated_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."updated_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."updated_at"') END AS target_value, NOT (CASE WHEN s."updated_at" IS NULL THEN (json_exists(d.body, '$."updated_at"')) AND (json_type(d.body, '$."updated_at"') = 'NULL') ELSE coalesce(s."updated_at" = (CASE WHEN json_type(d.body, '$."updated_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."updated_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."updated_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_orders s JOIN docs d ON d.collection = 'orders' AND d.doc_id = s.id
  UNION ALL SELECT 'order_items' AS table_name, s.id, 'order_id' AS column_name, CAST(s."order_id" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."order_id"')) THEN '<absent>' WHEN (json_type(d.body, '$."order_id"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."order_id"') END AS target_value, NOT (CASE WHEN s."order_id" IS NULL THEN (json_exists(d.body, '$."order_id"')) AND (json_type(d.body, '$."order_id"') = 'NULL') ELSE coalesce(abs(s."order_id"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."order_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."order_id"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."order_id"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."order_id"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id
  UNION ALL SELECT 'order_items' AS table_name, s.id, 'product_id' AS column_name, CAST(s."product_id" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."product_id"')) THEN '<absent>' WHEN (json_type(d.body, '$."product_id"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."product_id"') END AS target_value, NOT (CASE WHEN s."product_id" IS NULL THEN (json_exists(d.body, '$."product_id"')) AND (json_type(d.body, '$."product_id"') = 'NULL') ELSE coalesce(abs(s."product_id"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."product_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."product_id"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."product_id"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."product_id"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id
  UNION ALL SELECT 'order_items' AS table_name, s.id, 'quantity' AS column_name, CAST(s."quantity" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."quantity"')) THEN '<absent>' WHEN (json_type(d.body, '$."quantity"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."quantity"') END AS target_value, NOT (CASE WHEN s."quantity" IS NULL THEN (json_exists(d.body, '$."quantity"')) AND (json_type(d.body, '$."quantity"') = 'NULL') ELSE coalesce(abs(s."quantity"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."quantity"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."quantity"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."quantity"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."quantity"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id
  UNION ALL SELECT 'order_items' AS table_name, s.id, 'unit_price' AS column_name, CAST(s."unit_price" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."unit_price"')) THEN '<absent>' WHEN (json_type(d.body, '$."unit_price"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."unit_price"') END AS target_value, NOT (CASE WHEN s."unit_price" IS NULL THEN (json_exists(d.body, '$."unit_price"')) AND (json_type(d.body, '$."unit_price"') = 'NULL') ELSE coalesce(abs(s."unit_price"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."unit_price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."unit_price"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."unit_price"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."unit_price"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id
  UNION ALL SELECT 'order_items' AS table_name, s.id, 'created_at' AS column_name, strftime(s."created_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."created_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."created_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."created_at"') END AS target_value, NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_order_items s JOIN docs d ON d.collection = 'order_items' AND d.doc_id = s.id
  UNION ALL SELECT 'payments' AS table_name, s.id, 'order_id' AS column_name, CAST(s."order_id" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."order_id"')) THEN '<absent>' WHEN (json_type(d.body, '$."order_id"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."order_id"') END AS target_value, NOT (CASE WHEN s."order_id" IS NULL THEN (json_exists(d.body, '$."order_id"')) AND (json_type(d.body, '$."order_id"') = 'NULL') ELSE coalesce(abs(s."order_id"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."order_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."order_id"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."order_id"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."order_id"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id
  UNION ALL SELECT 'payments' AS table_name, s.id, 'payment_method' AS column_name, s."payment_method" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."payment_method"')) THEN '<absent>' WHEN (json_type(d.body, '$."payment_method"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."payment_method"') END AS target_value, NOT (CASE WHEN s."payment_method" IS NULL THEN (json_exists(d.body, '$."payment_method"')) AND (json_type(d.body, '$."payment_method"') = 'NULL') ELSE coalesce(s."payment_method" = (CASE WHEN json_type(d.body, '$."payment_method"') = 'VARCHAR' THEN json_extract_string(d.body, '$."payment_method"') END), false) END) AS differs FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id
  UNION ALL SELECT 'payments' AS table_name, s.id, 'amount' AS column_name, CAST(s."amount" AS VARCHAR) AS source_value, CASE WHEN NOT (json_exists(d.body, '$."amount"')) THEN '<absent>' WHEN (json_type(d.body, '$."amount"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."amount"') END AS target_value, NOT (CASE WHEN s."amount" IS NULL THEN (json_exists(d.body, '$."amount"')) AND (json_type(d.body, '$."amount"') = 'NULL') ELSE coalesce(abs(s."amount"::DECIMAL(38,10) - (CASE WHEN json_type(d.body, '$."amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(d.body, '$."amount"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."amount"')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) THEN round(TRY_CAST(trim(json_extract_string(d.body, '$."amount"')) AS DECIMAL(38,10)), 10) END)) <= 0.01, false) END) AS differs FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id
  UNION ALL SELECT 'payments' AS table_name, s.id, 'status' AS column_name, s."status" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."status"')) THEN '<absent>' WHEN (json_type(d.body, '$."status"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."status"') END AS target_value, NOT (CASE WHEN s."status" IS NULL THEN (json_exists(d.body, '$."status"')) AND (json_type(d.body, '$."status"') = 'NULL') ELSE coalesce(s."status" = (CASE WHEN json_type(d.body, '$."status"') = 'VARCHAR' THEN json_extract_string(d.body, '$."status"') END), false) END) AS differs FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id
  UNION ALL SELECT 'payments' AS table_name, s.id, 'transaction_ref' AS column_name, s."transaction_ref" AS source_value, CASE WHEN NOT (json_exists(d.body, '$."transaction_ref"')) THEN '<absent>' WHEN (json_type(d.body, '$."transaction_ref"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."transaction_ref"') END AS target_value, NOT (CASE WHEN s."transaction_ref" IS NULL THEN (json_exists(d.body, '$."transaction_ref"')) AND (json_type(d.body, '$."transaction_ref"') = 'NULL') ELSE coalesce(s."transaction_ref" = (CASE WHEN json_type(d.body, '$."transaction_ref"') = 'VARCHAR' THEN json_extract_string(d.body, '$."transaction_ref"') END), false) END) AS differs FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id
  UNION ALL SELECT 'payments' AS table_name, s.id, 'created_at' AS column_name, strftime(s."created_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."created_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."created_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."created_at"') END AS target_value, NOT (CASE WHEN s."created_at" IS NULL THEN (json_exists(d.body, '$."created_at"')) AND (json_type(d.body, '$."created_at"') = 'NULL') ELSE coalesce(s."created_at" = (CASE WHEN json_type(d.body, '$."created_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."created_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."created_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id
  UNION ALL SELECT 'payments' AS table_name, s.id, 'updated_at' AS column_name, strftime(s."updated_at" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS source_value, CASE WHEN NOT (json_exists(d.body, '$."updated_at"')) THEN '<absent>' WHEN (json_type(d.body, '$."updated_at"') = 'NULL') THEN NULL ELSE json_extract_string(d.body, '$."updated_at"') END AS target_value, NOT (CASE WHEN s."updated_at" IS NULL THEN (json_exists(d.body, '$."updated_at"')) AND (json_type(d.body, '$."updated_at"') = 'NULL') ELSE coalesce(s."updated_at" = (CASE WHEN json_type(d.body, '$."updated_at"') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(d.body, '$."updated_at"')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(d.body, '$."updated_at"')) AS TIMESTAMPTZ) END), false) END) AS differs FROM src_payments s JOIN docs d ON d.collection = 'payments' AND d.doc_id = s.id)
SELECT table_name, id, column_name, source_value, target_value FROM cells WHERE differs
