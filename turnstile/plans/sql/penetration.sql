-- Share of each club's active adults (accounts active at the end of May 2026) who bought a package in May 2026.
WITH adults AS (
    SELECT mb.member_id, a.club_id FROM member mb JOIN membership a ON a.membership_id = mb.membership_id
    WHERE mb.active AND mb.member_type_id IN (1, 2, 3) AND a.activation_ts <= TIMESTAMP '2026-06-01'
        AND (a.expiration_ts IS NULL OR a.expiration_ts > TIMESTAMP '2026-06-01')
),
bought AS (
    SELECT DISTINCT t.member_id FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND p.is_package AND t.member_id IS NOT NULL
        AND t.post_ts >= TIMESTAMP '2026-05-01' AND t.post_ts < TIMESTAMP '2026-06-01'
)
SELECT club_id, count(DISTINCT a.member_id) AS adults, count(DISTINCT b.member_id) AS buyers,
    CASE WHEN count(DISTINCT a.member_id) > 0 THEN count(DISTINCT b.member_id) / count(DISTINCT a.member_id) END AS rate
FROM adults a LEFT JOIN bought b ON b.member_id = a.member_id GROUP BY club_id
