-- Terminated accounts expiring in [2025-01-01, 2026-07-01) by month boundaries crossed since creation.
SELECT club_id, CAST(12 * (year(expiration_ts) - year(created_ts)) + month(expiration_ts) - month(created_ts) AS INTEGER) AS months,
    count(*) AS accounts
FROM membership WHERE status_id = 1 AND expiration_ts >= TIMESTAMP '2025-01-01' AND expiration_ts < TIMESTAMP '2026-07-01'
GROUP BY ALL
