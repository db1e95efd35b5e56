-- Active members per home club and usable email domain; NULL domain counts the rest.
WITH e AS (
    SELECT mb.member_id, a.club_id, lower(trim(mb.email)) AS em
    FROM member mb JOIN membership a ON a.membership_id = mb.membership_id
    WHERE mb.active AND a.status_id <> 1
),
d AS (
    SELECT member_id, club_id,
        CASE WHEN len(string_split(em, '@')) = 2 AND len(split_part(em, '@', 1)) > 0
                  AND len(split_part(em, '@', 2)) > 0 AND contains(split_part(em, '@', 2), '.')
             THEN split_part(em, '@', 2) END AS domain
    FROM e
)
SELECT club_id, domain, count(DISTINCT member_id) AS members FROM d GROUP BY ALL
