-- Visits and distinct visitors at club, region and company level in [2025-01-01, 2026-07-01).
WITH v AS (
    SELECT ch.checkin_id, ch.club_id, ch.member_id, c.region_id FROM checkin ch LEFT JOIN club c ON c.club_id = ch.club_id
    WHERE ch.checkin_ts >= TIMESTAMP '2025-01-01' AND ch.checkin_ts < TIMESTAMP '2026-07-01'
)
SELECT 'club' AS level, region_id, club_id, count(DISTINCT checkin_id) AS visits, count(DISTINCT member_id) AS visitors
FROM v GROUP BY region_id, club_id
UNION ALL
SELECT 'region', region_id, NULL, count(DISTINCT checkin_id), count(DISTINCT member_id) FROM v GROUP BY region_id
UNION ALL
SELECT 'company', NULL, NULL, count(DISTINCT checkin_id), count(DISTINCT member_id) FROM v
