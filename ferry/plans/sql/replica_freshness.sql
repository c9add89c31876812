-- Expected result of replica_freshness: newest change version per table in the log and in the target.
WITH raw AS (
  SELECT topic, decode(value) AS v, regexp_extract(topic, '[^.]*$') AS table_name
  FROM change_records WHERE starts_with(topic, 'postgres.public.') AND value IS NOT NULL),
objects AS (SELECT * FROM raw WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
ups AS (
  SELECT table_name, json_extract(v, '$.after') AS img, TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) AS ts_ms
  FROM objects WHERE json_extract_string(v, '$.op') IN ('c', 'u', 'r')),
imgs AS (
  SELECT table_name, img, ts_ms,
         CASE WHEN table_name = 'order_items' THEN json_extract_string(img, '$.created_at')
              ELSE json_extract_string(img, '$.updated_at') END AS vt
  FROM ups WHERE json_type(img) = 'OBJECT' AND TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) IS NOT NULL),
ok AS (
  SELECT * FROM imgs WHERE NOT (
    (json_extract_string(img, '$.price') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.price')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
    OR (json_extract_string(img, '$.unit_price') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.unit_price')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
    OR (json_extract_string(img, '$.total_amount') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.total_amount')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
    OR (json_extract_string(img, '$.amount') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.amount')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
    OR (json_extract_string(img, '$.created_at') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.created_at')), '^-?\d+$')
        AND NOT regexp_matches(trim(json_extract_string(img, '$.created_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$'))
    OR (json_extract_string(img, '$.updated_at') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.updated_at')), '^-?\d+$')
        AND NOT regexp_matches(trim(json_extract_string(img, '$.updated_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')))),
log AS (
  SELECT table_name, max(coalesce(
    CASE WHEN regexp_matches(trim(vt), '^-?\d+$') THEN make_timestamp(trim(vt)::BIGINT)::TIMESTAMPTZ
         WHEN regexp_matches(trim(vt), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(vt) AS TIMESTAMPTZ) END,
    make_timestamp(ts_ms * 1000)::TIMESTAMPTZ, TIMESTAMPTZ '2026-09-23 00:00:00+00')) AS log_latest
  FROM ok GROUP BY table_name),
tgt AS (
  SELECT collection AS table_name, max(CASE WHEN json_type(body, '$._source_ts') = 'VARCHAR'
    AND regexp_matches(trim(json_extract_string(body, '$._source_ts')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
    THEN TRY_CAST(trim(json_extract_string(body, '$._source_ts')) AS TIMESTAMPTZ) END) AS target_latest
  FROM replica_docs GROUP BY collection)
SELECT coalesce(l.table_name, t.table_name) AS table_name, l.log_latest, t.target_latest,
       (epoch_us(l.log_latest) - epoch_us(t.target_latest)) / 1e6 AS behind_seconds
FROM log l FULL OUTER JOIN tgt t ON l.table_name = t.table_name
