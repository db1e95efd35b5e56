-- Children present per club, time of day and age group in June 2026: every stay is set beside every tick of the month.
WITH stay AS (
    SELECT DISTINCT c.checkin_id, c.club_id, m.dob, c.checkin_ts,
        coalesce(c.checkout_ts, CASE WHEN CAST(c.checkin_ts AS DATE) = DATE '2026-06-30' THEN TIMESTAMP '2026-06-30 12:00:00'
            ELSE date_trunc('day', c.checkin_ts) + INTERVAL '23 hours 59 minutes' END) AS stay_end
    FROM checkin c JOIN member m USING (member_id)
    WHERE c.area = 'child_center'
), aged AS (
    SELECT *, (year(checkin_ts) - year(dob)) * 12 + month(checkin_ts) - month(dob) - CASE WHEN day(checkin_ts) < day(dob) THEN 1 ELSE 0 END AS months
    FROM stay
), tick AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30 23:45:00', INTERVAL 15 MINUTE)) AS t
), present AS (
    SELECT club_id, strftime(t, '%H:%M') AS time_of_day, months FROM aged JOIN tick ON checkin_ts < t AND t <= stay_end
), grouped AS (
    SELECT club_id, time_of_day, 'all' AS age_group FROM present
    UNION ALL
    SELECT club_id, time_of_day, CASE WHEN months BETWEEN 3 AND 11 THEN 'infant' WHEN months < 24 THEN '1'
        WHEN months >= 132 THEN '11+' ELSE CAST(months // 12 AS VARCHAR) END
    FROM present WHERE months IS NOT NULL
)
SELECT club_id, time_of_day, age_group, count(*) AS present, count(*) // 30 AS average FROM grouped GROUP BY ALL
