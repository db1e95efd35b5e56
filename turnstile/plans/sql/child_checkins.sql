-- Child-centre check-ins in [2025-01-01, 2026-07-01) per club, exact age and gender.
WITH s AS (
    SELECT c.checkin_id, c.club_id, c.member_id, m.membership_id,
        year(c.checkin_ts) - year(m.dob) - CASE WHEN month(c.checkin_ts) < month(m.dob)
            OR (month(c.checkin_ts) = month(m.dob) AND day(c.checkin_ts) < day(m.dob)) THEN 1 ELSE 0 END AS age,
        CASE WHEN upper(trim(m.gender)) IN ('M', 'F') THEN upper(trim(m.gender)) ELSE 'U' END AS gender
    FROM checkin c LEFT JOIN member m ON m.member_id = c.member_id
    WHERE c.area = 'child_center' AND c.checkin_ts >= TIMESTAMP '2025-01-01' AND c.checkin_ts < TIMESTAMP '2026-07-01'
)
SELECT club_id, CAST(age AS INTEGER) AS age, gender, count(DISTINCT checkin_id) AS checkins,
    count(DISTINCT member_id) AS children, count(DISTINCT membership_id) AS accounts
FROM s GROUP BY ALL
