-- Expected result of restricted_deletes: products that order items reference are not deleted.
SELECT p.id, CASE WHEN count(i.id) > 0 THEN 'refused' ELSE 'deleted' END AS outcome, count(i.id) AS "references"
FROM src_products p LEFT JOIN src_order_items i ON i.product_id = p.id
GROUP BY p.id
