-- Orders per status on both sides; absent and null statuses form the null group.
WITH s AS (SELECT status AS g, count(*) AS n FROM src_orders GROUP BY status),
t AS (SELECT json_extract_string(body, '$.status') AS g, count(*) AS n
      FROM (SELECT DISTINCT collection, doc_id, body FROM replica_docs WHERE collection = 'orders') GROUP BY 1)
SELECT coalesce(s.g, t.g) AS status, coalesce(s.n, 0)::BIGINT AS source_count, coalesce(t.n, 0)::BIGINT AS target_count,
       coalesce(s.n, 0) = coalesce(t.n, 0) AS passed
FROM s FULL OUTER JOIN t ON s.g IS NOT DISTINCT FROM t.g
