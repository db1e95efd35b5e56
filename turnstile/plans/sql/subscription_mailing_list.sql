-- Primary members accepting mail on active accounts, plus members on a subscription open at 2026-06-01.
WITH a AS (
    SELECT mb.member_id FROM member mb JOIN membership m ON m.membership_id = mb.membership_id
    WHERE mb.member_type_id = 1 AND mb.active AND m.status_id = 2 AND NOT coalesce(mb.do_not_mail, false)
),
b AS (
    SELECT member_id FROM subscription WHERE member_id IS NOT NULL AND activation_ts <= TIMESTAMP '2026-06-01'
        AND (termination_ts IS NULL OR termination_ts > TIMESTAMP '2026-06-01')
),
u AS (SELECT member_id FROM a UNION SELECT member_id FROM b)
SELECT u.member_id, mb.membership_id, m.club_id,
    CASE WHEN u.member_id IN (SELECT member_id FROM a) THEN 'primary' ELSE 'subscriber' END AS reason
FROM u JOIN member mb ON mb.member_id = u.member_id LEFT JOIN membership m ON m.membership_id = mb.membership_id
