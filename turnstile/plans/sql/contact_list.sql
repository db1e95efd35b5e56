-- Active members with usable email, its status, first phone and opt-outs on 1 June 2026.
WITH phone AS (
    SELECT membership_id, contact_type_id, trim(value) AS number,
        row_number() OVER (PARTITION BY membership_id ORDER BY contact_type_id, contact_id) AS place
    FROM contact WHERE contact_type_id <= 3 AND trim(value) <> ''
),
refused AS (SELECT DISTINCT membership_id FROM contact WHERE contact_type_id <= 3 AND do_not_call),
address AS (
    SELECT lower(trim(value)) AS email, status, row_number() OVER (PARTITION BY lower(trim(value)) ORDER BY from_ts DESC, contact_id DESC) AS place
    FROM contact WHERE contact_type_id = 4 AND status IS NOT NULL AND from_ts <= TIMESTAMP '2026-06-01'
        AND (thru_ts IS NULL OR thru_ts > TIMESTAMP '2026-06-01')
),
people AS (
    SELECT m.*, a.club_id, CASE WHEN regexp_full_match(lower(trim(m.email)), '[^@]+@[^@]*\.[^@]*') THEN lower(trim(m.email)) END AS address
    FROM member m JOIN membership a ON a.membership_id = m.membership_id
    WHERE m.active AND a.status_id <> 1
)
SELECT p.member_id, p.membership_id, p.club_id, p.first_name, p.last_name, p.address AS email,
    coalesce(s.status, 'Subscribed') AS email_status, f.contact_type_id AS phone_type_id, f.number AS phone_number,
    coalesce(p.do_not_mail, false) AS do_not_mail, r.membership_id IS NOT NULL AS do_not_phone
FROM people p
LEFT JOIN phone f ON f.membership_id = p.membership_id AND f.place = 1
LEFT JOIN address s ON s.email = p.address AND s.place = 1
LEFT JOIN refused r ON r.membership_id = p.membership_id
