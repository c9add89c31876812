-- The orders table after the sentinel order is set to PAID (or inserted) with a fresh updated_at.
SELECT id, customer_id, CASE WHEN id = 999999 THEN 'PAID' ELSE status END AS status, total_amount, created_at,
       CASE WHEN id = 999999 THEN TIMESTAMPTZ '2026-09-23 00:00:00+00' ELSE updated_at END AS updated_at
FROM src_orders
UNION ALL
SELECT 999999, 1, 'PAID', 100.00::DECIMAL(12,2), TIMESTAMPTZ '2026-09-23 00:00:00+00', TIMESTAMPTZ '2026-09-23 00:00:00+00'
WHERE NOT EXISTS (SELECT 1 FROM src_orders WHERE id = 999999)
