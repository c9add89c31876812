-- One document per order of the replica, with its customer, items and payments.
WITH
{changes},
{winners},
present AS (SELECT * FROM winners WHERE r = 1),
images AS (SELECT DISTINCT u.table_name, u.id, u.img FROM usable u JOIN present w USING (table_name, id, "offset")),
c AS (
  SELECT s.id, s.name, s.email FROM src_customers s JOIN present w ON w.table_name = 'customers' AND w.id = s.id AND w."offset" IS NULL
  UNION ALL
  SELECT id, json_extract_string(img, '$.name') AS name,
         json_extract_string(img, '$.email') AS email
  FROM images WHERE table_name = 'customers'),
p AS (
  SELECT s.id, s.name FROM src_products s JOIN present w ON w.table_name = 'products' AND w.id = s.id AND w."offset" IS NULL
  UNION ALL
  SELECT id, json_extract_string(img, '$.name') AS name
  FROM images WHERE table_name = 'products'),
o AS (
  SELECT s.id, s.customer_id, s.status, s.total_amount, s.created_at, s.updated_at FROM src_orders s JOIN present w ON w.table_name = 'orders' AND w.id = s.id AND w."offset" IS NULL
  UNION ALL
  SELECT id, TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
         json_extract_string(img, '$.status') AS status,
         round(TRY_CAST(trim(json_extract_string(img, '$.total_amount')) AS DECIMAL(38,10)), 2)::DECIMAL(12,2) AS total_amount,
         coalesce(make_timestamp(TRY_CAST(trim(json_extract_string(img, '$.created_at')) AS BIGINT))::TIMESTAMPTZ, TRY_CAST(trim(json_extract_string(img, '$.created_at')) AS TIMESTAMPTZ)) AS created_at,
         coalesce(make_timestamp(TRY_CAST(trim(json_extract_string(img, '$.updated_at')) AS BIGINT))::TIMESTAMPTZ, TRY_CAST(trim(json_extract_string(img, '$.updated_at')) AS TIMESTAMPTZ)) AS updated_at
  FROM images WHERE table_name = 'orders'),
i AS (
  SELECT s.id, s.order_id, s.product_id, s.quantity, s.unit_price FROM src_order_items s JOIN present w ON w.table_name = 'order_items' AND w.id = s.id AND w."offset" IS NULL
  UNION ALL
  SELECT id, TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id,
         TRY_CAST(json_extract_string(img, '$.quantity') AS INT) AS quantity,
         round(TRY_CAST(trim(json_extract_string(img, '$.unit_price')) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS unit_price
  FROM images WHERE table_name = 'order_items'),
y AS (
  SELECT s.id, s.order_id, s.payment_method, s.amount, s.status FROM src_payments s JOIN present w ON w.table_name = 'payments' AND w.id = s.id AND w."offset" IS NULL
  UNION ALL
  SELECT id, TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
         json_extract_string(img, '$.payment_method') AS payment_method,
         round(TRY_CAST(trim(json_extract_string(img, '$.amount')) AS DECIMAL(38,10)), 2)::DECIMAL(12,2) AS amount,
         json_extract_string(img, '$.status') AS status
  FROM images WHERE table_name = 'payments'),
items AS (
  SELECT i.order_id AS id, list({'id': i.id, 'product_id': i.product_id, 'product_name': p.name, 'quantity': i.quantity,
                                 'unit_price': i.unit_price} ORDER BY i.id) AS items
  FROM i LEFT JOIN p ON p.id = i.product_id GROUP BY 1),
payments AS (
  SELECT order_id AS id, list({'id': id, 'payment_method': payment_method, 'amount': amount, 'status': status} ORDER BY id) AS payments
  FROM y GROUP BY 1)
SELECT o.id, o.customer_id, o.status, o.total_amount, o.created_at, o.updated_at,
       CASE WHEN c.id IS NOT NULL THEN {'id': c.id, 'name': c.name, 'email': c.email} END AS customer,
       coalesce(items.items, []) AS items, coalesce(payments.payments, []) AS payments
FROM o LEFT JOIN c ON c.id = o.customer_id LEFT JOIN items ON items.id = o.id LEFT JOIN payments ON payments.id = o.id
