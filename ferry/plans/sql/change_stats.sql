-- Expected result of change_stats, computed with plain SQL.
WITH raw_all AS (
  SELECT topic, "partition", "offset", "timestamp", value FROM change_records WHERE starts_with(topic, 'postgres.public.')),
-- Change records read as a plain SQL pipeline: route, parse, classify, version.
raw AS (
  SELECT topic, "partition", "offset", "timestamp", value, regexp_extract(topic, '[^.]*$') AS table_name,
         decode(value) AS text FROM raw_all),
parsed AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_obj
  FROM raw),
env AS (
  SELECT *, CASE WHEN is_obj THEN json_extract_string(text, '$.op') END AS op,
         CASE WHEN is_obj THEN TRY_CAST(json_extract_string(text, '$.source.ts_ms') AS BIGINT) END AS ts_ms
  FROM parsed),
imgs AS (
  SELECT *, CASE WHEN op IN ('c', 'u', 'r') THEN json_extract(text, '$.after')
                 WHEN op = 'd' THEN json_extract(text, '$.before') END AS img0
  FROM env),
classified AS (
  SELECT *, CASE WHEN json_type(img0) = 'OBJECT' THEN img0 END AS img FROM imgs),
checked AS (
  SELECT topic, "partition", "offset", "timestamp", table_name, text, op, img, ts_ms,
    TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) AS id,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_obj THEN 'bad_json'
         WHEN op IS NULL OR op NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
         WHEN img IS NULL OR TRY_CAST(json_extract_string(img, '$.id') AS BIGINT) IS NULL THEN 'missing_image'
         WHEN (json_extract_string(img, '$.price') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.price')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) OR (json_extract_string(img, '$.unit_price') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.unit_price')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) OR (json_extract_string(img, '$.total_amount') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.total_amount')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'))
           OR (json_extract_string(img, '$.amount') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.amount')), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')) OR (json_extract_string(img, '$.created_at') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.created_at')), '^-?\d+$') AND NOT regexp_matches(trim(json_extract_string(img, '$.created_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')) OR (json_extract_string(img, '$.updated_at') IS NOT NULL AND NOT regexp_matches(trim(json_extract_string(img, '$.updated_at')), '^-?\d+$') AND NOT regexp_matches(trim(json_extract_string(img, '$.updated_at')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')) THEN 'bad_value'
    END AS reason
  FROM classified),
usable AS (
  SELECT topic, "partition", "offset", "timestamp", table_name, op, id, img,
    CASE WHEN op <> 'd' THEN coalesce(
      CASE WHEN regexp_matches(trim(CASE WHEN table_name = 'order_items' THEN json_extract_string(img, '$.created_at') ELSE json_extract_string(img, '$.updated_at') END), '^-?\d+$') THEN make_timestamp(trim(CASE WHEN table_name = 'order_items' THEN json_extract_string(img, '$.created_at') ELSE json_extract_string(img, '$.updated_at') END)::BIGINT)::TIMESTAMPTZ WHEN regexp_matches(trim(CASE WHEN table_name = 'order_items' THEN json_extract_string(img, '$.created_at') ELSE json_extract_string(img, '$.updated_at') END), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN TRY_CAST(trim(CASE WHEN table_name = 'order_items' THEN json_extract_string(img, '$.created_at') ELSE json_extract_string(img, '$.updated_at') END) AS TIMESTAMPTZ) END,
      make_timestamp(ts_ms * 1000)::TIMESTAMPTZ, TIMESTAMPTZ '2026-09-23 00:00:00+00') END AS version,
    make_timestamp(ts_ms * 1000)::TIMESTAMPTZ AS commit_ts
  FROM checked WHERE reason IS NULL),
per AS (
  SELECT time_bucket(INTERVAL 5 SECOND, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         count(*)::BIGINT AS events, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS applied,
         count(*) FILTER (WHERE reason IS NULL AND op IN ('c', 'r'))::BIGINT AS inserts,
         count(*) FILTER (WHERE reason IS NULL AND op = 'u')::BIGINT AS updates,
         count(*) FILTER (WHERE reason IS NULL AND op = 'd')::BIGINT AS deletes
  FROM checked GROUP BY 1)
SELECT window_start, events, applied, (events - applied)::BIGINT AS errors, inserts, updates, deletes,
       (sum(events) OVER (ORDER BY window_start))::BIGINT AS running_events,
       (sum(applied) OVER (ORDER BY window_start))::BIGINT AS running_applied, events / 5.0 AS rate
FROM per
