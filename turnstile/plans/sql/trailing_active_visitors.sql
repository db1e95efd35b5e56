-- Members seen at a club in the 30 days up to each day of May 2026, against those of the day before.
WITH visit AS (SELECT DISTINCT club_id, member_id, CAST(checkin_ts AS DATE) AS v FROM checkin),
day AS (SELECT CAST(unnest(generate_series(DATE '2026-05-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day),
state AS (
    SELECT club_id, day, member_id, bool_or(v BETWEEN day - 29 AND day) AS today, bool_or(v BETWEEN day - 30 AND day - 1) AS yesterday
    FROM day JOIN visit ON v BETWEEN day - 30 AND day GROUP BY ALL
)
SELECT club_id, day, count_if(today) AS active, count_if(today AND NOT yesterday) AS gained, count_if(yesterday AND NOT today) AS lost
FROM state GROUP BY ALL
