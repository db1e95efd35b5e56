-- Accounts created in May 2026 with the channel of the first enrolment fee posted within a day of the creation.
WITH chosen AS (
    SELECT a.membership_id, a.club_id, a.status_id, CAST(a.created_ts AS DATE) AS event_date,
        (SELECT min(m.member_id) FROM member m WHERE m.membership_id = a.membership_id AND m.member_type_id = 1) AS member_id
    FROM membership a WHERE CAST(a.created_ts AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
), fee AS (
    SELECT t.membership_id, t.employee_id, row_number() OVER (PARTITION BY t.membership_id ORDER BY t.post_ts, i.item_id) AS place
    FROM tran t JOIN tran_item i USING (tran_id) JOIN product p USING (product_id) JOIN chosen c USING (membership_id)
    WHERE p.category = 'enrollment_fee' AND t.post_ts >= c.event_date - INTERVAL 1 DAY AND t.post_ts < c.event_date + INTERVAL 2 DAY
)
SELECT c.membership_id, c.club_id, c.status_id, c.member_id, c.event_date,
    CASE WHEN f.place IS NULL THEN NULL WHEN f.employee_id = -6 THEN 'online' WHEN f.employee_id = -2 THEN 'automated'
        WHEN f.employee_id = -5 THEN 'loyalty' ELSE 'club' END AS sales_channel
FROM chosen c LEFT JOIN fee f ON f.membership_id = c.membership_id AND f.place = 1
WHERE c.member_id IS NOT NULL
