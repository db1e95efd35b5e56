-- Card cafe purchases in the week of 2026-06-08 per member, with the member's check-ins that week.
WITH buys AS (
    SELECT t.member_id, count(*) AS purchases, sum(t.amount) AS spend FROM tran t
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND t.payment_type_id IN (4, 5, 6) AND t.member_id IS NOT NULL
        AND t.post_ts >= TIMESTAMP '2026-06-08' AND t.post_ts < TIMESTAMP '2026-06-15'
        AND EXISTS (SELECT 1 FROM tran_item i JOIN product p ON p.product_id = i.product_id
                    WHERE i.tran_id = t.tran_id AND p.department = 'Cafe')
    GROUP BY t.member_id
),
v AS (
    SELECT member_id, count(DISTINCT checkin_id) AS visits FROM checkin
    WHERE checkin_ts >= TIMESTAMP '2026-06-08' AND checkin_ts < TIMESTAMP '2026-06-15' GROUP BY member_id
)
SELECT b.member_id, b.purchases, b.spend::DECIMAL(19,4) AS spend, coalesce(v.visits, 0) AS visits
FROM buys b LEFT JOIN v ON v.member_id = b.member_id
