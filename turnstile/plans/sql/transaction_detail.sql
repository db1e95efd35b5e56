-- Item ledger of every account in [2025-01-01, 2026-07-01), voided items flagged.
SELECT i.item_id, t.tran_id, t.membership_id, t.post_ts, t.tran_type_id, t.reason_id, trim(p.description) AS description,
    i.quantity, i.amount, i.tax, coalesce(i.discount, 0)::DECIMAL(19,4) AS discount, t.payment_type_id,
    t.tran_voided_id IS NOT NULL AS voided
FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id LEFT JOIN product p ON p.product_id = i.product_id
WHERE t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
