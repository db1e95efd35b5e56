-- Adults who joined in May 2026, and those of them who bought a package within 30 days.
WITH joiner AS (
    SELECT m.member_id, m.join_date, a.club_id FROM member m JOIN membership a USING (membership_id)
    WHERE m.active AND m.member_type_id IN (1, 2, 3) AND m.join_date >= DATE '2026-05-01' AND m.join_date < DATE '2026-06-01'
        AND a.status_id <> 4 AND (a.expiration_ts IS NULL OR a.expiration_ts > TIMESTAMP '2026-06-01')
)
SELECT club_id, count(*) AS joiners, count_if(bought) AS buyers, count_if(bought) / count(*) AS rate
FROM (
    SELECT j.*, EXISTS (
        SELECT 1 FROM tran t JOIN tran_item i USING (tran_id) JOIN product p USING (product_id)
        WHERE t.member_id = j.member_id AND t.tran_voided_id IS NULL AND t.tran_type_id = 3 AND p.is_package AND i.amount <> 0
            AND date_diff('day', j.join_date, CAST(t.post_ts AS DATE)) BETWEEN 0 AND 30
    ) AS bought FROM joiner j
) GROUP BY club_id
