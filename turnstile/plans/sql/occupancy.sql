-- Children present in each club's child centre every 15 minutes of 2026-06-15, with now 2026-06-15 18:00.
WITH stays AS (
    SELECT DISTINCT checkin_id, club_id, checkin_ts,
        coalesce(checkout_ts, CASE WHEN CAST(checkin_ts AS DATE) = DATE '2026-06-15' THEN TIMESTAMP '2026-06-15 18:00:00'
                                   ELSE CAST(CAST(checkin_ts AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE END) AS stay_end
    FROM checkin WHERE area = 'child_center'
),
day_stays AS (
    SELECT * FROM stays WHERE checkin_ts < TIMESTAMP '2026-06-16' AND stay_end > TIMESTAMP '2026-06-15'
),
ticks AS (SELECT unnest(range(TIMESTAMP '2026-06-15 00:15:00', TIMESTAMP '2026-06-16 00:00:01', INTERVAL 15 MINUTE)) AS tick),
clubs AS (SELECT DISTINCT club_id FROM day_stays)
SELECT c.club_id, t.tick, count(s.checkin_id) AS present
FROM clubs c CROSS JOIN ticks t LEFT JOIN day_stays s ON s.club_id = c.club_id AND s.checkin_ts < t.tick AND t.tick <= s.stay_end
GROUP BY c.club_id, t.tick
