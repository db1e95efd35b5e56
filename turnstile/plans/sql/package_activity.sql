-- Package sales and deliveries per club, department and month in [2025-01-01, 2026-07-01).
WITH sold AS (
    SELECT t.club_id, p.department_id, CAST(date_trunc('month', t.post_ts) AS DATE) AS month,
        sum(i.quantity * p.sessions_per_unit) AS sold_sessions, sum(i.amount) AS sold_amount
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND p.is_package
        AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
    GROUP BY ALL
),
delivered AS (
    SELECT s.club_id, p.department_id, CAST(date_trunc('month', s.delivered_ts) AS DATE) AS month, count(*) AS delivered,
        sum(CASE WHEN p.session_minutes = 30 THEN 0.5 ELSE 1 END) AS weighted_delivered, sum(s.session_price) AS delivered_value
    FROM package_session s LEFT JOIN tran_item i ON i.item_id = s.package_item_id
    LEFT JOIN (SELECT * FROM product WHERE is_package) p ON p.product_id = i.product_id
    WHERE s.delivered_ts >= TIMESTAMP '2025-01-01' AND s.delivered_ts < TIMESTAMP '2026-07-01'
    GROUP BY ALL
)
SELECT coalesce(a.club_id, b.club_id) AS club_id, coalesce(a.department_id, b.department_id) AS department_id,
    coalesce(a.month, b.month) AS month, coalesce(a.sold_sessions, 0)::BIGINT AS sold_sessions,
    coalesce(a.sold_amount, 0)::DECIMAL(19,4) AS sold_amount, coalesce(b.delivered, 0) AS delivered,
    coalesce(b.weighted_delivered, 0)::DECIMAL(19,1) AS weighted_delivered, coalesce(b.delivered_value, 0)::DECIMAL(19,4) AS delivered_value
FROM sold a FULL JOIN delivered b
    ON a.club_id = b.club_id AND a.department_id IS NOT DISTINCT FROM b.department_id AND a.month = b.month
