-- Keys with an unusable change that no later delete and no later present version has made good.
WITH
{changes},
{winners},
keys AS (SELECT DISTINCT topic, "partition", "offset", decode(key) AS key FROM change_records),
rejected AS (
  SELECT c.table_name, c."offset",
         CASE WHEN json_valid(k.key) AND json_type(k.key, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(k.key, '$.id') AS BIGINT) END AS id
  FROM checked c JOIN keys k USING (topic, "partition", "offset")
  WHERE c.reason IS NOT NULL AND c.table_name IN ('customers', 'products', 'orders', 'order_items', 'payments')),
settled AS (
  SELECT table_name, id, max("offset") AS upto
  FROM (SELECT table_name, id, "offset" FROM usable WHERE op = 'd' UNION ALL SELECT table_name, id, "offset" FROM winners WHERE r = 1)
  GROUP BY ALL)
SELECT r.table_name, r.id, count(*) AS records, min(r."offset") AS first_offset,
       EXISTS (SELECT 1 FROM winners w WHERE w.r = 1 AND w.table_name = r.table_name AND w.id = r.id) AS present
FROM rejected r LEFT JOIN settled s ON s.table_name = r.table_name AND s.id = r.id
WHERE s.upto IS NULL OR s.upto <= r."offset" GROUP BY r.table_name, r.id
