-- Statement lines of May 2026 for accounts not terminated at the month's start.
WITH names AS (
    SELECT membership_id, arg_min(trim(first_name) || ' ' || trim(last_name), member_id) AS name
    FROM member WHERE member_type_id = 1 GROUP BY membership_id
)
SELECT t.tran_id, t.membership_id, n.name, t.post_ts, t.tran_type_id, t.amount,
    (m.dues_balance + m.product_balance)::DECIMAL(19,4) AS balance_due
FROM tran t JOIN membership m ON m.membership_id = t.membership_id LEFT JOIN names n ON n.membership_id = t.membership_id
WHERE t.tran_voided_id IS NULL AND t.post_ts >= TIMESTAMP '2026-05-01' AND t.post_ts < TIMESTAMP '2026-06-01'
    AND (m.expiration_ts IS NULL OR m.expiration_ts > TIMESTAMP '2026-05-01')
