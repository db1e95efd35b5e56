-- Pairs of products bought by common accounts in [2025-01-01, 2026-07-01).
WITH bought AS (
    SELECT DISTINCT t.membership_id, i.product_id
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND i.quantity > 0
      AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both
    FROM bought a JOIN bought b ON a.membership_id = b.membership_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, x.n AS buyers_a, y.n AS buyers_b, buyers_both,
    buyers_both::DOUBLE * (SELECT count(DISTINCT membership_id) FROM bought) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b
