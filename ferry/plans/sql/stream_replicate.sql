-- Expected result of stream_replicate: the batch replay of the whole log.
WITH
{changes},
{winners}
SELECT table_name, id, version, "offset" FROM winners WHERE r = 1
