-- Expected result of marker_history, computed with plain SQL.
WITH
{changes}
SELECT "partition", "offset", op, CASE WHEN op <> 'd' THEN json_extract_string(img, '$.status') END AS status,
       version, commit_ts
FROM usable WHERE table_name = 'orders' AND id = 999999
