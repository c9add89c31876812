-- Expected result of decode_changes, computed with plain SQL.
WITH
{changes}
SELECT topic, "partition", "offset", table_name, op, id, version, commit_ts FROM usable
