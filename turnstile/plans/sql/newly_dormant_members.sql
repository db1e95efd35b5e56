-- Primary members whose last visit turned 57 days old after 2026-05-25 and by 2026-06-01.
WITH seen AS (
    SELECT m.member_id, a.membership_id, a.club_id, coalesce(
        (SELECT CAST(max(c.checkin_ts) AS DATE) FROM checkin c WHERE c.member_id = m.member_id AND c.checkin_ts < TIMESTAMP '2026-06-01'),
        CAST(a.activation_ts AS DATE)) AS last_visit
    FROM member m JOIN membership a USING (membership_id)
    WHERE m.active AND m.member_type_id = 1 AND a.status_id = 2
)
SELECT *, CAST(last_visit + INTERVAL 57 DAY AS DATE) AS dormant_on FROM seen
WHERE last_visit + INTERVAL 57 DAY > DATE '2026-05-25' AND last_visit + INTERVAL 57 DAY <= DATE '2026-06-01'
