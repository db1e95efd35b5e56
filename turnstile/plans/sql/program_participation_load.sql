-- Partner-programme enrolments active on 2026-05-01 whose account has club access, per programme and home club.
SELECT DATE '2026-05-01' AS month, e.program_id, a.club_id, count(DISTINCT e.member_id) AS members,
    count(DISTINCT a.membership_id) AS accounts
FROM enrolment e JOIN member mb ON mb.member_id = e.member_id JOIN membership a ON a.membership_id = mb.membership_id
WHERE e.enrolled_ts <= TIMESTAMP '2026-05-01' AND (e.terminated_ts IS NULL OR e.terminated_ts > TIMESTAMP '2026-05-01')
    AND a.activation_ts <= TIMESTAMP '2026-05-01' AND (a.expiration_ts IS NULL OR a.expiration_ts > TIMESTAMP '2026-05-01')
GROUP BY ALL
