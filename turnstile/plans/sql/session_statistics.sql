-- Package sales against weighted sessions delivered in May 2026 per club.
WITH sales AS (
    SELECT t.club_id, sum(i.amount) AS sales
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id IN (3, 5) AND t.tran_voided_id IS NULL AND p.is_package
        AND t.post_ts >= TIMESTAMP '2026-05-01' AND t.post_ts < TIMESTAMP '2026-06-01'
    GROUP BY ALL
),
del AS (
    SELECT s.club_id, sum(CASE WHEN p.session_minutes = 30 THEN 0.5 ELSE 1 END) AS weighted, sum(s.session_price) AS value
    FROM package_session s LEFT JOIN tran_item i ON i.item_id = s.package_item_id
    LEFT JOIN (SELECT * FROM product WHERE is_package) p ON p.product_id = i.product_id
    WHERE s.delivered_ts >= TIMESTAMP '2026-05-01' AND s.delivered_ts < TIMESTAMP '2026-06-01'
    GROUP BY ALL
)
SELECT coalesce(a.club_id, b.club_id) AS club_id, coalesce(a.sales, 0)::DECIMAL(19,4) AS sales,
    coalesce(b.weighted, 0)::DECIMAL(19,1) AS weighted, coalesce(b.value, 0)::DECIMAL(19,4) AS value,
    CASE WHEN coalesce(b.weighted, 0) <> 0 THEN CAST(b.value AS DOUBLE) / CAST(b.weighted AS DOUBLE) END AS avg_price
FROM sales a FULL JOIN del b ON a.club_id = b.club_id
