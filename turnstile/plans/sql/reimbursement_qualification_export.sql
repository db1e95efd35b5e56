-- May 2026's qualifying adult per account: eight club visits, at most two counted per day.
WITH enrol AS (
    SELECT * FROM enrolment WHERE enrolled_ts < TIMESTAMP '2026-06-01' AND (terminated_ts IS NULL OR terminated_ts >= TIMESTAMP '2026-05-01')
),
eligible AS (
    SELECT * FROM member WHERE member_type_id IN (1, 2, 3) AND member_id IN (SELECT member_id FROM enrol)
),
per_day AS (
    SELECT member_id, CAST(checkin_ts AS DATE) AS d, count(DISTINCT checkin_id) AS n FROM checkin
    WHERE area = 'club' AND checkin_ts >= TIMESTAMP '2026-05-01' AND checkin_ts < TIMESTAMP '2026-06-01'
    GROUP BY ALL
),
counted AS (SELECT member_id, sum(least(n, 2)) AS visits FROM per_day GROUP BY member_id),
q AS (SELECT e.*, c.visits FROM eligible e JOIN counted c ON c.member_id = e.member_id WHERE c.visits >= 8),
w AS (
    SELECT *, row_number() OVER (PARTITION BY membership_id ORDER BY visits DESC, member_type_id, dob ASC NULLS LAST, member_id) AS r
    FROM q
),
prog AS (
    SELECT member_id, arg_max(program_id, (enrolled_ts, -program_id)) AS program_id FROM enrol GROUP BY member_id
)
SELECT w.membership_id, w.member_id, p.program_id, w.visits::BIGINT AS visits
FROM w LEFT JOIN prog p ON p.member_id = w.member_id WHERE r = 1
