-- Swipes in [2025-01-01, 2026-07-01) kept only when more than five minutes after the member's last kept swipe.
WITH RECURSIVE s AS (
    SELECT DISTINCT checkin_id, member_id, club_id, checkin_ts FROM checkin
    WHERE checkin_ts >= TIMESTAMP '2025-01-01' AND checkin_ts < TIMESTAMP '2026-07-01'
),
o AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY checkin_ts, checkin_id) AS rn FROM s),
walk AS (
    SELECT member_id, rn, checkin_ts AS last_kept, true AS kept FROM o WHERE rn = 1
    UNION ALL
    SELECT o.member_id, o.rn,
        CASE WHEN o.checkin_ts > w.last_kept + INTERVAL 5 MINUTE THEN o.checkin_ts ELSE w.last_kept END,
        o.checkin_ts > w.last_kept + INTERVAL 5 MINUTE
    FROM walk w JOIN o ON o.member_id = w.member_id AND o.rn = w.rn + 1
)
SELECT o.checkin_id, o.member_id, o.club_id, o.checkin_ts FROM walk w JOIN o ON o.member_id = w.member_id AND o.rn = w.rn
WHERE w.kept
