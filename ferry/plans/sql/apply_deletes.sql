-- Expected result of apply_deletes, computed with plain SQL.
WITH
{changes}
SELECT DISTINCT collection, doc_id FROM replica_docs d
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.op = 'd' AND u.table_name = d.collection AND u.id = d.doc_id)
