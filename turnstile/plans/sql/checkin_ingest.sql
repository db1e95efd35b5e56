-- Clean check-ins: replays once, rows of unknown members or clubs, reversed stays or impossible times left out.
SELECT DISTINCT ch.checkin_id, ch.club_id, ch.member_id, ch.checkin_ts, ch.utc_ts, ch.zone, ch.area, ch.checkout_ts,
    ch.loaded_utc_ts, CAST(ch.checkin_ts AS DATE) AS visit_date
FROM checkin ch
WHERE ch.member_id IN (SELECT member_id FROM member) AND ch.club_id IN (SELECT club_id FROM club)
    AND NOT coalesce(ch.checkout_ts < ch.checkin_ts, false)
    AND ch.checkin_ts >= TIMESTAMP '2015-01-01' AND ch.checkin_ts < ch.loaded_utc_ts + INTERVAL 1 DAY
