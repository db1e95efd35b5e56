-- Latest check-in received per displayed club in the 72 hours before 2026-06-30 12:00 UTC.
WITH r AS (
    SELECT club_id, max(utc_ts) AS last_checkin FROM checkin
    WHERE loaded_utc_ts > TIMESTAMP '2026-06-30 12:00:00' - INTERVAL 72 HOUR AND loaded_utc_ts <= TIMESTAMP '2026-06-30 12:00:00'
    GROUP BY club_id
)
SELECT c.club_id, r.last_checkin, r.last_checkin IS NULL OR r.last_checkin < TIMESTAMP '2026-06-30 10:00:00' AS stale
FROM club c LEFT JOIN r ON r.club_id = c.club_id WHERE c.display
