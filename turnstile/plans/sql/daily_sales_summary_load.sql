-- Month-to-date sales summary for as_of 2026-06-01: the period is May 2026, yesterday is 2026-05-31.
WITH fees AS (
    SELECT t.membership_id, t.club_id, i.amount
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND p.category = 'enrollment_fee'
        AND t.post_ts >= TIMESTAMP '2026-05-01' AND t.post_ts < TIMESTAMP '2026-06-01'
),
acc AS (
    SELECT club_id, count(*) AS new_accounts,
        count(*) FILTER (WHERE created_ts >= TIMESTAMP '2026-05-31') AS new_yesterday,
        count(*) FILTER (WHERE membership_id NOT IN (SELECT membership_id FROM fees WHERE membership_id IS NOT NULL)) AS no_fee_joins
    FROM membership WHERE created_ts >= TIMESTAMP '2026-05-01' AND created_ts < TIMESTAMP '2026-06-01' GROUP BY club_id
),
exp AS (
    SELECT club_id, count(*) AS expirations, count(*) FILTER (WHERE expiration_ts >= TIMESTAMP '2026-05-31') AS expired_yesterday
    FROM membership WHERE status_id = 1 AND expiration_ts >= TIMESTAMP '2026-05-01' AND expiration_ts < TIMESTAMP '2026-06-01'
    GROUP BY club_id
),
fee AS (SELECT club_id, sum(amount) AS fee_amount FROM fees GROUP BY club_id),
clubs AS (SELECT club_id FROM acc UNION SELECT club_id FROM exp UNION SELECT club_id FROM fee)
SELECT c.club_id, coalesce(new_accounts, 0) AS new_accounts, coalesce(new_yesterday, 0) AS new_yesterday,
    coalesce(fee_amount, 0)::DECIMAL(19,4) AS fee_amount, coalesce(no_fee_joins, 0) AS no_fee_joins,
    coalesce(expirations, 0) AS expirations, coalesce(expired_yesterday, 0) AS expired_yesterday
FROM clubs c LEFT JOIN acc USING (club_id) LEFT JOIN exp USING (club_id) LEFT JOIN fee USING (club_id)
