-- May 2026 package buyers split into old and new business by their net purchases in the six months before.
WITH s AS (
    SELECT t.club_id, t.member_id, t.post_ts, i.amount
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id IN (3, 5) AND t.tran_voided_id IS NULL AND p.is_package AND t.member_id IS NOT NULL
        AND t.post_ts >= TIMESTAMP '2025-11-01' AND t.post_ts < TIMESTAMP '2026-06-01'
),
buyers AS (SELECT club_id, member_id, sum(amount) AS amount FROM s WHERE post_ts >= TIMESTAMP '2026-05-01' GROUP BY ALL),
hist AS (SELECT member_id, sum(amount) AS before FROM s WHERE post_ts < TIMESTAMP '2026-05-01' GROUP BY ALL)
SELECT b.club_id, CASE WHEN coalesce(h.before, 0) <> 0 THEN 'old' ELSE 'new' END AS kind,
    count(DISTINCT b.member_id) AS buyers, sum(b.amount)::DECIMAL(19,4) AS amount
FROM buyers b LEFT JOIN hist h ON h.member_id = b.member_id GROUP BY ALL
