-- Check-ins per programme, month and club under the enrolments in force at the visit.
WITH visits AS (
    SELECT DISTINCT ON (checkin_id) checkin_id, member_id, club_id, checkin_ts FROM checkin
    WHERE checkin_ts >= TIMESTAMP '2025-01-01' AND checkin_ts < TIMESTAMP '2026-07-01'
)
SELECT p.program_id, CAST(date_trunc('month', v.checkin_ts) AS DATE) AS month, v.club_id, count(*) AS visits,
    count(DISTINCT v.member_id) AS members, count(DISTINCT (v.member_id, CAST(v.checkin_ts AS DATE))) AS visit_days
FROM visits v CROSS JOIN (SELECT DISTINCT program_id FROM enrolment) p
WHERE EXISTS (
    SELECT 1 FROM enrolment e WHERE e.member_id = v.member_id AND e.program_id = p.program_id
        AND e.enrolled_ts <= v.checkin_ts AND (e.terminated_ts IS NULL OR e.terminated_ts > v.checkin_ts)
)
GROUP BY ALL
