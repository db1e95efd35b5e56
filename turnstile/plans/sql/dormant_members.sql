-- Primary members of active accounts idle for at least 57 days at 2026-06-01.
WITH p AS (
    SELECT mb.member_id, mb.membership_id, a.activation_ts FROM member mb JOIN membership a ON a.membership_id = mb.membership_id
    WHERE mb.member_type_id = 1 AND a.status_id = 2
),
last AS (SELECT member_id, max(checkin_ts) AS last FROM checkin WHERE checkin_ts < TIMESTAMP '2026-06-01' GROUP BY member_id),
lv AS (
    SELECT p.member_id, p.membership_id, coalesce(CAST(l.last AS DATE), CAST(p.activation_ts AS DATE)) AS last_visit
    FROM p LEFT JOIN last l ON l.member_id = p.member_id
)
SELECT member_id, membership_id, last_visit, CAST(date_diff('day', last_visit, DATE '2026-06-01') AS INTEGER) AS idle_days
FROM lv WHERE date_diff('day', last_visit, DATE '2026-06-01') >= 57
