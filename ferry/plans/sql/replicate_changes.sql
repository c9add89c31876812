-- Expected result of replicate_changes, computed with plain SQL.
WITH
{changes},
{winners}
SELECT table_name, id, version, "offset" FROM winners WHERE r = 1
