-- Family members breaking plan rules at 2026-06-01 with a junior age limit of 19.
WITH m AS (
    SELECT mb.*, CAST(year(DATE '2026-06-01') - year(dob)
        - CASE WHEN month(dob) > 6 OR (month(dob) = 6 AND day(dob) > 1) THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM member mb JOIN membership a ON a.membership_id = mb.membership_id
    WHERE mb.active AND a.status_id <> 1
),
extra AS (SELECT membership_id FROM m WHERE member_type_id = 2 GROUP BY membership_id HAVING count(*) > 1)
SELECT member_id, membership_id, member_type_id, 'junior_over_age' AS issue, age FROM m WHERE member_type_id = 4 AND age >= 19
UNION ALL SELECT member_id, membership_id, member_type_id, 'junior_near_age', age FROM m WHERE member_type_id = 4 AND age = 18
UNION ALL SELECT member_id, membership_id, member_type_id, 'extra_partner', age FROM m
    WHERE member_type_id = 2 AND membership_id IN (SELECT membership_id FROM extra)
UNION ALL SELECT member_id, membership_id, member_type_id, 'no_birth_date', age FROM m WHERE dob IS NULL
UNION ALL SELECT member_id, membership_id, member_type_id, 'future_birth_date', age FROM m WHERE dob > DATE '2026-06-01'
