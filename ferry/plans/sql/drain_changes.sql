-- Expected result of drain_changes: the batch replay, drained in time.
WITH
{changes},
{winners}
SELECT table_name, id, version, "offset", true AS drained FROM winners WHERE r = 1
