-- Expected result of orders_documents, computed with plain SQL.
SELECT id AS _id, customer_id, status, total_amount::DOUBLE AS total_amount,
  CASE WHEN created_at IS NOT NULL THEN strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN microsecond(created_at) % 1000000 <> 0 THEN strftime(created_at AT TIME ZONE 'UTC', '.%f') ELSE '' END || '+00:00' END AS created_at,
  CASE WHEN updated_at IS NOT NULL THEN strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN microsecond(updated_at) % 1000000 <> 0 THEN strftime(updated_at AT TIME ZONE 'UTC', '.%f') ELSE '' END || '+00:00' END AS updated_at,
  strftime(coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00') AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN microsecond(coalesce(updated_at, created_at, TIMESTAMPTZ '2026-09-23 00:00:00+00')) % 1000000 <> 0
            THEN strftime(coalesce(updated_at, created_at) AT TIME ZONE 'UTC', '.%f') ELSE '' END || '+00:00' AS _source_ts
FROM src_orders
