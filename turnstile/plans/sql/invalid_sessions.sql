-- Sessions delivered in [2025-01-01, 2026-07-01) with no check-in by the member that day.
SELECT s.session_id, s.member_id, s.club_id, s.employee_id, s.delivered_ts,
    (SELECT max(c.checkin_ts) FROM checkin c WHERE c.member_id = s.member_id AND c.checkin_ts < s.delivered_ts) AS last_visit
FROM package_session s
WHERE s.delivered_ts >= TIMESTAMP '2025-01-01' AND s.delivered_ts < TIMESTAMP '2026-07-01'
    AND NOT EXISTS (SELECT 1 FROM checkin c WHERE c.member_id = s.member_id AND CAST(c.checkin_ts AS DATE) = CAST(s.delivered_ts AS DATE))
