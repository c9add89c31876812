-- The ten most-changed keys per table among usable changes, once per log position, with their share.
WITH raw AS (
  SELECT DISTINCT topic, "partition", "offset", split_part(topic, '.', 3) AS table_name, decode(value) AS v
  FROM change_records WHERE starts_with(topic, 'postgres.public.') AND value IS NOT NULL),
objects AS (
  SELECT * FROM raw WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END),
recs AS (
  SELECT topic, "partition", "offset", table_name, json_extract_string(v, '$.op') AS op,
         CASE WHEN json_extract_string(v, '$.op') = 'd' THEN TRY_CAST(json_extract_string(v, '$.before.id') AS BIGINT)
              ELSE TRY_CAST(json_extract_string(v, '$.after.id') AS BIGINT) END AS id
  FROM objects),
usable AS (SELECT * FROM recs WHERE op IN ('c', 'u', 'r', 'd') AND id IS NOT NULL),
per AS (SELECT table_name, id, count(*) AS records FROM usable GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY records DESC, id) AS rank,
                  sum(records) OVER (PARTITION BY table_name) AS total FROM per)
SELECT table_name, rank::INTEGER AS rank, id, records::BIGINT AS records, (records / total)::DOUBLE AS share
FROM ranked WHERE rank <= 10
