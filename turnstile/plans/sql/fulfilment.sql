-- Membership cards per home club and week of joining in [2025-01-01, 2026-07-01): new accounts' members and added members.
SELECT a.club_id, CAST(date_trunc('week', m.join_date) AS DATE) AS week,
    count(*) FILTER (WHERE NOT (m.join_date > CAST(a.created_ts AS DATE))) AS new_cards,
    count(*) FILTER (WHERE m.join_date > CAST(a.created_ts AS DATE)) AS added_cards
FROM member m JOIN membership a ON a.membership_id = m.membership_id
WHERE m.join_date >= DATE '2025-01-01' AND m.join_date < DATE '2026-07-01'
GROUP BY ALL
