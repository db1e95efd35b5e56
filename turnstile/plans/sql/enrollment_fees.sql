-- Enrolment fee of each account created in [2025-01-01, 2026-07-01), with its selling channel.
WITH acc AS (
    SELECT membership_id, club_id, created_ts FROM membership
    WHERE created_ts >= TIMESTAMP '2025-01-01' AND created_ts < TIMESTAMP '2026-07-01'
),
sold AS (
    SELECT a.membership_id, sum(i.amount) AS fee,
        arg_min(t.club_id = 9999 OR t.employee_id = -6, (t.post_ts, t.tran_id)) AS online
    FROM acc a JOIN tran t ON t.membership_id = a.membership_id JOIN tran_item i ON i.tran_id = t.tran_id
    JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND p.category = 'enrollment_fee'
        AND t.post_ts >= a.created_ts AND t.post_ts <= a.created_ts + INTERVAL 7 DAY
    GROUP BY a.membership_id
)
SELECT a.membership_id, a.club_id, a.created_ts, coalesce(s.fee, 0)::DECIMAL(19,4) AS fee, coalesce(s.fee, 0) = 0 AS zero_fee,
    CASE WHEN s.membership_id IS NULL THEN NULL WHEN s.online THEN 'online' ELSE 'club' END AS channel
FROM acc a LEFT JOIN sold s ON s.membership_id = a.membership_id
