-- May 2026 (month to date for as_of 2026-06-01) new accounts and enrolment-fee sales per advisor and home club.
WITH new AS (
    SELECT membership_id, club_id, advisor_id FROM membership
    WHERE created_ts >= TIMESTAMP '2026-05-01' AND created_ts < TIMESTAMP '2026-06-01'
),
fees AS (
    SELECT t.membership_id, sum(i.amount) AS fee
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND p.category = 'enrollment_fee'
        AND t.post_ts >= TIMESTAMP '2026-05-01' AND t.post_ts < TIMESTAMP '2026-06-01'
    GROUP BY t.membership_id
)
SELECT n.advisor_id, n.club_id, count(*) AS new_accounts, coalesce(sum(f.fee), 0)::DECIMAL(19,4) AS fee_amount,
    count(*) FILTER (WHERE f.membership_id IS NULL) AS no_fee_joins
FROM new n LEFT JOIN fees f ON f.membership_id = n.membership_id
GROUP BY n.advisor_id, n.club_id
