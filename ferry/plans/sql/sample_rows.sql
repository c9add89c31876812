-- The 1,000 orders with the smallest seeded md5 hash of their id, ties by id.
SELECT * FROM src_orders ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR), 1, 15))::BIGINT, id LIMIT 1000
