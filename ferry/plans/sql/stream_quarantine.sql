-- Expected result of stream_quarantine: the quarantine of the whole log.
WITH
{changes}
SELECT topic, "partition", "offset", reason, text AS value FROM checked WHERE reason IS NOT NULL
