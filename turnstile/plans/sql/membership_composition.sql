-- Active members of accounts active at 2026-06-01 per home club, member type, gender and age band.
WITH m AS (
    SELECT a.club_id, mb.member_type_id, mb.membership_id,
        CASE WHEN upper(trim(mb.gender)) IN ('M', 'F') THEN upper(trim(mb.gender)) ELSE 'U' END AS gender,
        2026 - year(mb.dob) - CASE WHEN month(mb.dob) > 6 OR (month(mb.dob) = 6 AND day(mb.dob) > 1) THEN 1 ELSE 0 END AS age
    FROM member mb JOIN membership a ON a.membership_id = mb.membership_id
    WHERE mb.active AND a.activation_ts <= TIMESTAMP '2026-06-01'
        AND (a.expiration_ts IS NULL OR a.expiration_ts > TIMESTAMP '2026-06-01')
)
SELECT club_id, member_type_id, gender,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 19 THEN 'under_19' WHEN age <= 25 THEN '19_25'
         WHEN age <= 40 THEN '26_40' WHEN age <= 55 THEN '41_55' ELSE 'over_55' END AS band,
    count(*) AS members, count(DISTINCT membership_id) AS accounts
FROM m GROUP BY ALL
