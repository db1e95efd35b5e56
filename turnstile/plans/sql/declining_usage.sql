-- Accounts activated 90 to 180 days before 2026-06-01 whose visits fall across three 30-day windows.
WITH acc AS (
    SELECT membership_id, club_id FROM membership
    WHERE status_id <> 1 AND CAST(activation_ts AS DATE) BETWEEN DATE '2026-06-01' - 180 AND DATE '2026-06-01' - 90
),
v AS (
    SELECT mb.membership_id,
        count(DISTINCT ch.checkin_id) FILTER (WHERE CAST(ch.checkin_ts AS DATE) >= DATE '2026-06-01' - 90
            AND CAST(ch.checkin_ts AS DATE) < DATE '2026-06-01' - 60) AS v1,
        count(DISTINCT ch.checkin_id) FILTER (WHERE CAST(ch.checkin_ts AS DATE) >= DATE '2026-06-01' - 60
            AND CAST(ch.checkin_ts AS DATE) < DATE '2026-06-01' - 30) AS v2,
        count(DISTINCT ch.checkin_id) FILTER (WHERE CAST(ch.checkin_ts AS DATE) >= DATE '2026-06-01' - 30
            AND CAST(ch.checkin_ts AS DATE) < DATE '2026-06-01') AS v3
    FROM checkin ch JOIN member mb ON mb.member_id = ch.member_id GROUP BY mb.membership_id
)
SELECT a.membership_id, a.club_id, coalesce(v1, 0) AS v1, coalesce(v2, 0) AS v2, coalesce(v3, 0) AS v3
FROM acc a LEFT JOIN v ON v.membership_id = a.membership_id
WHERE coalesce(v1, 0) > coalesce(v2, 0) AND coalesce(v2, 0) > coalesce(v3, 0)
