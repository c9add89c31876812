-- Expected result of converge: the log and the snapshot folded together.
WITH
{changes},
{winners}
SELECT table_name, id, version, "offset" FROM winners WHERE r = 1
