-- Partner enrolments in [2025-01-01, 2026-07-01) classed as new (within seven days of joining) or transfer.
SELECT e.enrolment_id, e.member_id, e.program_id,
    CAST(date_diff('day', m.join_date, CAST(e.enrolled_ts AS DATE)) AS INTEGER) AS days_after_join,
    CASE WHEN date_diff('day', m.join_date, CAST(e.enrolled_ts AS DATE)) BETWEEN 0 AND 7 THEN 'new' ELSE 'transfer' END AS kind
FROM enrolment e LEFT JOIN member m ON m.member_id = e.member_id
WHERE e.enrolled_ts >= TIMESTAMP '2025-01-01' AND e.enrolled_ts < TIMESTAMP '2026-07-01'
