-- Visits per club, hour, gender and age band in [2025-01-01, 2026-07-01).
WITH v AS (
    SELECT DISTINCT checkin_id, club_id, member_id, checkin_ts FROM checkin
    WHERE checkin_ts >= TIMESTAMP '2025-01-01' AND checkin_ts < TIMESTAMP '2026-07-01'
),
a AS (
    SELECT v.*, m.gender,
        year(checkin_ts) - year(m.dob) - CASE WHEN month(checkin_ts) < month(m.dob)
            OR (month(checkin_ts) = month(m.dob) AND day(checkin_ts) < day(m.dob)) THEN 1 ELSE 0 END AS age
    FROM v LEFT JOIN member m ON m.member_id = v.member_id
)
SELECT club_id, CAST(hour(checkin_ts) AS INTEGER) AS hour,
    CASE WHEN upper(trim(gender)) IN ('M', 'F') THEN upper(trim(gender)) ELSE 'U' END AS gender,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 19 THEN 'under_19' WHEN age <= 25 THEN '19_25'
         WHEN age <= 40 THEN '26_40' WHEN age <= 55 THEN '41_55' ELSE 'over_55' END AS band,
    count(*) AS visits
FROM a GROUP BY ALL
