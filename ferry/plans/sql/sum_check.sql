-- Money totals per side; a document's amount counts when it is a JSON number or numeric text.
WITH docs AS (SELECT DISTINCT collection, doc_id, body FROM replica_docs),
amt AS (SELECT collection, CASE WHEN json_type(body, '$.' || f) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
          OR (json_type(body, '$.' || f) = 'VARCHAR'
              AND regexp_full_match(trim(json_extract_string(body, '$.' || f)), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))
          THEN round(TRY_CAST(trim(json_extract_string(body, '$.' || f)) AS DECIMAL(38,10)), 2) END AS v
        FROM docs JOIN (VALUES ('orders', 'total_amount'), ('payments', 'amount')) m(c, f) ON docs.collection = m.c),
s AS (SELECT 'orders.total_amount' AS check_name, coalesce(sum(total_amount), 0)::DECIMAL(38,2) AS source_total FROM src_orders
      UNION ALL SELECT 'payments.amount', coalesce(sum(amount), 0)::DECIMAL(38,2) FROM src_payments),
t AS (SELECT 'orders.total_amount' AS check_name, coalesce(sum(v), 0)::DECIMAL(38,2) AS target_total FROM amt WHERE collection = 'orders'
      UNION ALL SELECT 'payments.amount', coalesce(sum(v), 0)::DECIMAL(38,2) FROM amt WHERE collection = 'payments')
SELECT check_name, source_total, target_total, abs(source_total - target_total) < 0.10 AS passed FROM s JOIN t USING (check_name)
