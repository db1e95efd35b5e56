-- Members visiting other clubs more than their home club in [2025-01-01, 2026-07-01).
WITH per_club AS (
    SELECT ch.member_id, ch.club_id, a.club_id AS home_club_id, count(DISTINCT ch.checkin_id) AS n
    FROM checkin ch JOIN member mb ON mb.member_id = ch.member_id JOIN membership a ON a.membership_id = mb.membership_id
    WHERE ch.checkin_ts >= TIMESTAMP '2025-01-01' AND ch.checkin_ts < TIMESTAMP '2026-07-01'
    GROUP BY ALL
),
s AS (
    SELECT member_id, home_club_id, coalesce(sum(n) FILTER (WHERE club_id = home_club_id), 0) AS home_visits,
        coalesce(sum(n) FILTER (WHERE club_id <> home_club_id), 0) AS away_visits,
        arg_max(club_id, (n, -club_id)) FILTER (WHERE club_id <> home_club_id) AS top_away_club
    FROM per_club GROUP BY ALL
)
SELECT member_id, home_club_id, home_visits::BIGINT AS home_visits, away_visits::BIGINT AS away_visits, top_away_club
FROM s WHERE away_visits > home_visits
