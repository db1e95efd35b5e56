-- New accounts per region and club for the business day 2026-05-11 07:00 to 2026-05-12 07:00.
SELECT c.region_id, m.club_id, count(DISTINCT m.membership_id) AS new_accounts
FROM membership m LEFT JOIN club c ON c.club_id = m.club_id
WHERE m.created_ts >= TIMESTAMP '2026-05-11 07:00:00' AND m.created_ts < TIMESTAMP '2026-05-12 07:00:00'
GROUP BY ALL
