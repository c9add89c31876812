-- Expected result of guarded_upsert, computed with plain SQL.
WITH
{changes},
upserts AS (SELECT * FROM usable WHERE op <> 'd'),
docs AS (SELECT DISTINCT collection AS table_name, doc_id AS id, body FROM replica_docs),
events AS (
  SELECT table_name, id, -1::BIGINT AS pos, false AS is_del, CASE WHEN json_type(body, '$._source_ts') = 'VARCHAR' THEN
    CASE WHEN regexp_matches(trim(json_extract_string(body, '$._source_ts')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
         THEN TRY_CAST(trim(json_extract_string(body, '$._source_ts')) AS TIMESTAMPTZ) END END AS version FROM docs
  UNION ALL SELECT table_name, id, "offset", op = 'd', version FROM upserts),
last_del AS (SELECT table_name, id, NULL::BIGINT AS d FROM events WHERE false),
alive AS (
  SELECT e.* FROM events e LEFT JOIN last_del l USING (table_name, id)
  WHERE NOT e.is_del AND (l.d IS NULL OR e.pos > l.d)),
winners AS (
  SELECT table_name, id, version, CASE WHEN pos >= 0 THEN pos END AS "offset",
         row_number() OVER (PARTITION BY table_name, id
                            ORDER BY (pos = -1 AND version IS NULL) DESC, version DESC, pos DESC) AS r
  FROM alive)
SELECT table_name, id, version, "offset" FROM winners WHERE r = 1
