-- Whether the sentinel order document exists and holds status PAID; always one row.
SELECT count(*) > 0 AS found, max(json_extract_string(body, '$.status')) AS status,
       coalesce(max(json_extract_string(body, '$.status')) = 'PAID', false) AS passed
FROM replica_docs WHERE collection = 'orders' AND doc_id = 999999
