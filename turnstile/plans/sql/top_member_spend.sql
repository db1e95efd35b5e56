-- Top 100 spending members per department, ties at the boundary kept.
WITH spend AS (
    SELECT p.department_id, t.member_id, sum(i.amount) AS spend, sum(i.quantity) AS quantity
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id LEFT JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id IN (3, 5) AND t.tran_voided_id IS NULL AND t.member_id IS NOT NULL
        AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
    GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY department_id ORDER BY spend DESC) AS r FROM spend)
SELECT department_id, member_id, spend::DECIMAL(19,4) AS spend, quantity::BIGINT AS quantity, r::INTEGER AS rank
FROM ranked WHERE r <= 100
