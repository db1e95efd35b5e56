-- Accounts created in [2026-01-01, 2026-07-01) whose primary member can be mailed, with the sign-up channel.
WITH acc AS (
    SELECT membership_id, club_id, created_ts FROM membership
    WHERE created_ts >= TIMESTAMP '2026-01-01' AND created_ts < TIMESTAMP '2026-07-01'
),
sold AS (
    SELECT a.membership_id, arg_min(t.club_id = 9999 OR t.employee_id = -6, (t.post_ts, t.tran_id)) AS online
    FROM acc a JOIN tran t ON t.membership_id = a.membership_id JOIN tran_item i ON i.tran_id = t.tran_id
    JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND p.category = 'enrollment_fee'
        AND t.post_ts >= a.created_ts AND t.post_ts <= a.created_ts + INTERVAL 7 DAY
    GROUP BY a.membership_id
),
prim AS (
    SELECT membership_id, arg_min(member_id, member_id) AS member_id, arg_min(email, member_id) AS email,
        arg_min(do_not_mail, member_id) AS do_not_mail
    FROM member WHERE member_type_id = 1 GROUP BY membership_id
),
e AS (
    SELECT a.membership_id, a.club_id, a.created_ts, p.member_id, lower(trim(p.email)) AS em, p.do_not_mail,
        CASE WHEN s.membership_id IS NULL THEN NULL WHEN s.online THEN 'online' ELSE 'club' END AS channel
    FROM acc a JOIN prim p ON p.membership_id = a.membership_id LEFT JOIN sold s ON s.membership_id = a.membership_id
)
SELECT membership_id, club_id, created_ts, member_id, em AS email, channel FROM e
WHERE NOT coalesce(do_not_mail, false) AND len(string_split(em, '@')) = 2 AND len(split_part(em, '@', 1)) > 0
    AND len(split_part(em, '@', 2)) > 0 AND contains(split_part(em, '@', 2), '.')
