-- Visit days in May 2026 and monthly dues of members on their latest overlapping enrolment.
WITH enrol AS (
    SELECT * FROM enrolment WHERE enrolled_ts < TIMESTAMP '2026-06-01' AND (terminated_ts IS NULL OR terminated_ts >= TIMESTAMP '2026-05-01')
),
latest AS (
    SELECT member_id, arg_max(enrolment_id, (enrolled_ts, enrolment_id)) AS enrolment_id,
        arg_max(program_id, (enrolled_ts, enrolment_id)) AS program_id
    FROM enrol GROUP BY member_id
),
days AS (
    SELECT member_id, count(DISTINCT CAST(checkin_ts AS DATE)) AS visit_days FROM checkin
    WHERE checkin_ts >= TIMESTAMP '2026-05-01' AND checkin_ts < TIMESTAMP '2026-06-01' GROUP BY member_id
)
SELECT l.member_id, l.enrolment_id, l.program_id, coalesce(d.visit_days, 0) AS visit_days, a.dues_price AS dues
FROM latest l LEFT JOIN days d ON d.member_id = l.member_id LEFT JOIN member mb ON mb.member_id = l.member_id
LEFT JOIN membership a ON a.membership_id = mb.membership_id
