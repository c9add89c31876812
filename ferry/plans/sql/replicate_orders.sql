-- Expected result of replicate_orders, computed with plain SQL.
WITH
{changes},
ext AS (
  SELECT id, customer_id, status, total_amount, created_at, updated_at,
         coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') AS version, -1::BIGINT AS pos, false AS is_del
  FROM src_orders),
lg AS (
  SELECT id, TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id, json_extract_string(img, '$.status') AS status,
         CASE WHEN regexp_matches(trim(json_extract_string(img, '$.total_amount')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
              THEN round(TRY_CAST(trim(json_extract_string(img, '$.total_amount')) AS DECIMAL(38,10)), 2)::DECIMAL(12,2) END AS total_amount,
         CASE WHEN regexp_matches(trim(json_extract_string(img, '$.created_at')), '^-?\d+$') THEN make_timestamp(trim(json_extract_string(img, '$.created_at'))::BIGINT)::TIMESTAMPTZ WHEN regexp_matches(trim(json_extract_string(img, '$.created_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(img, '$.created_at')) AS TIMESTAMPTZ) END AS created_at, CASE WHEN regexp_matches(trim(json_extract_string(img, '$.updated_at')), '^-?\d+$') THEN make_timestamp(trim(json_extract_string(img, '$.updated_at'))::BIGINT)::TIMESTAMPTZ WHEN regexp_matches(trim(json_extract_string(img, '$.updated_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(json_extract_string(img, '$.updated_at')) AS TIMESTAMPTZ) END AS updated_at,
         version, "offset" AS pos, op = 'd' AS is_del
  FROM usable WHERE table_name = 'orders'),
events AS (SELECT * FROM ext UNION ALL SELECT * FROM lg),
last_del AS (SELECT id, max(pos) AS d FROM events WHERE is_del GROUP BY id),
alive AS (SELECT e.* FROM events e LEFT JOIN last_del l USING (id) WHERE NOT e.is_del AND (l.d IS NULL OR e.pos > l.d)),
winners AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC, pos DESC) AS r FROM alive)
SELECT id, customer_id, status, total_amount, created_at, updated_at, version FROM winners WHERE r = 1
