-- Active members who joined 30, 60, 90 or 120 days before 2026-06-01, with their visits in the 30 days before.
WITH m AS (
    SELECT mb.member_id, mb.membership_id, a.club_id, mb.join_date,
        CAST(date_diff('day', mb.join_date, DATE '2026-06-01') AS INTEGER) AS milestone_days
    FROM member mb JOIN membership a ON a.membership_id = mb.membership_id
    WHERE mb.active AND a.status_id <> 1 AND date_diff('day', mb.join_date, DATE '2026-06-01') IN (30, 60, 90, 120)
),
v AS (
    SELECT member_id, count(DISTINCT checkin_id) AS visits_30 FROM checkin
    WHERE checkin_ts >= TIMESTAMP '2026-05-02' AND checkin_ts < TIMESTAMP '2026-06-01' GROUP BY member_id
)
SELECT m.*, coalesce(v.visits_30, 0) AS visits_30 FROM m LEFT JOIN v ON v.member_id = m.member_id
