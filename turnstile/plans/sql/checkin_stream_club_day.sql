-- Visits and distinct visitors per club and local day over the whole check-in table.
SELECT club_id, CAST(checkin_ts AS DATE) AS visit_date, count(DISTINCT checkin_id) AS visits, count(DISTINCT member_id) AS visitors
FROM checkin GROUP BY ALL
