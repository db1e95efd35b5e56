-- Check-ins made at or after the end of the member's account; replayed check-ins count once.
SELECT DISTINCT c.checkin_id, c.member_id, a.membership_id, c.club_id, c.checkin_ts, a.expiration_ts AS since
FROM checkin c JOIN member m ON m.member_id = c.member_id JOIN membership a ON a.membership_id = m.membership_id
WHERE a.expiration_ts <= c.checkin_ts
