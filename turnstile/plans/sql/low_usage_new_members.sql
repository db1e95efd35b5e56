-- Accounts activated on 2026-05-01 (31 days before 2026-06-01) with fewer than five visits.
WITH acc AS (
    SELECT membership_id, club_id FROM membership WHERE CAST(activation_ts AS DATE) = DATE '2026-05-01' AND status_id <> 1
),
v AS (
    SELECT mb.membership_id, count(DISTINCT ch.checkin_id) AS visits
    FROM checkin ch JOIN member mb ON mb.member_id = ch.member_id
    WHERE ch.checkin_ts >= TIMESTAMP '2026-05-01' AND ch.checkin_ts < TIMESTAMP '2026-06-01'
    GROUP BY mb.membership_id
)
SELECT a.membership_id, a.club_id, coalesce(v.visits, 0) AS visits
FROM acc a LEFT JOIN v ON v.membership_id = a.membership_id WHERE coalesce(v.visits, 0) < 5
