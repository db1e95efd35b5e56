-- Gift-card issues and redemptions in closed drawers per club and day in [2025-01-01, 2026-07-01).
WITH live AS (
    SELECT t.* FROM tran t JOIN drawer d ON d.drawer_activity_id = t.drawer_activity_id
    WHERE d.status_id = 3 AND t.tran_voided_id IS NULL AND t.tran_type_id = 3
        AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
),
issued AS (
    SELECT l.club_id, CAST(l.post_ts AS DATE) AS post_date, sum(i.amount) AS issued
    FROM live l JOIN tran_item i ON i.tran_id = l.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE p.category = 'gift_card' GROUP BY ALL
),
redeemed AS (
    SELECT club_id, CAST(post_ts AS DATE) AS post_date, sum(amount) AS redeemed FROM live WHERE payment_type_id = 7 GROUP BY ALL
)
SELECT coalesce(i.club_id, r.club_id) AS club_id, coalesce(i.post_date, r.post_date) AS post_date,
    coalesce(i.issued, 0)::DECIMAL(19,4) AS issued, coalesce(r.redeemed, 0)::DECIMAL(19,4) AS redeemed
FROM issued i FULL JOIN redeemed r ON r.club_id = i.club_id AND r.post_date = i.post_date
