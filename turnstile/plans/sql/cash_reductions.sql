-- Fee and recurring add-on sales of accounts that asked to cancel in May 2026 within 30 days of joining.
SELECT i.item_id, m.membership_id, t.club_id, i.product_id, i.amount, m.cancel_requested_ts
FROM membership m JOIN tran t ON t.membership_id = m.membership_id JOIN tran_item i ON i.tran_id = t.tran_id
JOIN product p ON p.product_id = i.product_id
WHERE m.cancel_requested_ts >= TIMESTAMP '2026-05-01' AND m.cancel_requested_ts < TIMESTAMP '2026-06-01'
    AND m.cancel_requested_ts >= m.created_ts AND m.cancel_requested_ts <= m.created_ts + INTERVAL 30 DAY
    AND t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND p.category IN ('enrollment_fee', 'recurring')
    AND t.post_ts >= m.created_ts AND t.post_ts <= m.created_ts + INTERVAL 30 DAY
