-- Visits per club, hour and quarter-hour bin (minutes 0-15, 16-30, 31-45, 46-59) in [2025-01-01, 2026-07-01).
SELECT club_id, CAST(hour(checkin_ts) AS INTEGER) AS hour, CAST(greatest(minute(checkin_ts) - 1, 0) // 15 AS INTEGER) AS bin,
    count(DISTINCT checkin_id) AS visits
FROM checkin WHERE checkin_ts >= TIMESTAMP '2025-01-01' AND checkin_ts < TIMESTAMP '2026-07-01'
GROUP BY ALL
