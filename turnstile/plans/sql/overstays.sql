-- Child-centre stays over 120 minutes, missing check-outs and children present at 2026-06-15 18:00.
WITH s AS (
    SELECT DISTINCT checkin_id, club_id, member_id, checkin_ts, checkout_ts FROM checkin
    WHERE area = 'child_center' AND checkin_ts <= TIMESTAMP '2026-06-15 18:00:00'
),
m AS (
    SELECT *, CAST(floor((epoch_us(coalesce(checkout_ts, TIMESTAMP '2026-06-15 18:00:00')) - epoch_us(checkin_ts)) / 60000000.0) AS BIGINT) AS minutes_in FROM s
),
st AS (
    SELECT *, CASE WHEN checkout_ts IS NULL AND CAST(checkin_ts AS DATE) = DATE '2026-06-15' THEN 'present'
                   WHEN checkout_ts IS NULL THEN 'missing_checkout'
                   WHEN minutes_in > 120 THEN 'overstay' END AS status
    FROM m
)
SELECT checkin_id, club_id, member_id, checkin_ts, minutes_in::BIGINT AS minutes_in, status FROM st WHERE status IS NOT NULL
