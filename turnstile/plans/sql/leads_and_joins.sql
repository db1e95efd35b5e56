-- Accounts created (leads) and activated (joins) per home club and day in [2025-01-01, 2026-07-01).
WITH x AS (
    SELECT club_id, CAST(created_ts AS DATE) AS day, 1 AS leads, 0 AS joins FROM membership
    WHERE created_ts >= TIMESTAMP '2025-01-01' AND created_ts < TIMESTAMP '2026-07-01'
    UNION ALL
    SELECT club_id, CAST(activation_ts AS DATE), 0, 1 FROM membership
    WHERE activation_ts >= TIMESTAMP '2025-01-01' AND activation_ts < TIMESTAMP '2026-07-01'
)
SELECT club_id, day, sum(leads)::BIGINT AS leads, sum(joins)::BIGINT AS joins FROM x GROUP BY ALL
