-- Expected result of quarantine_changes, computed with plain SQL.
WITH
{changes}
SELECT topic, "partition", "offset", reason, text AS value FROM checked WHERE reason IS NOT NULL
