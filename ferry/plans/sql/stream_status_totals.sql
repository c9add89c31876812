-- Rows and money per status of the orders and payments that hold after the whole log.
WITH
{changes},
{winners},
present AS (SELECT * FROM winners WHERE r = 1),
images AS (SELECT DISTINCT u.table_name, u.id, u.img FROM usable u JOIN present w USING (table_name, id, "offset")),
o AS (
  SELECT s.id, s.status, s.total_amount FROM src_orders s JOIN present w ON w.table_name = 'orders' AND w.id = s.id AND w."offset" IS NULL
  UNION ALL
  SELECT id, json_extract_string(img, '$.status') AS status,
         round(TRY_CAST(trim(json_extract_string(img, '$.total_amount')) AS DECIMAL(38,10)), 2)::DECIMAL(12,2) AS total_amount
  FROM images WHERE table_name = 'orders'),
y AS (
  SELECT s.id, s.status, s.amount FROM src_payments s JOIN present w ON w.table_name = 'payments' AND w.id = s.id AND w."offset" IS NULL
  UNION ALL
  SELECT id, json_extract_string(img, '$.status') AS status,
         round(TRY_CAST(trim(json_extract_string(img, '$.amount')) AS DECIMAL(38,10)), 2)::DECIMAL(12,2) AS amount
  FROM images WHERE table_name = 'payments')
SELECT table_name, status, count(*) AS rows, sum(coalesce(amount, 0))::DECIMAL(38,2) AS total
FROM (SELECT 'orders' AS table_name, status, total_amount AS amount FROM o UNION ALL SELECT 'payments', status, amount FROM y)
GROUP BY ALL
