-- Account notes from cancellation requests, suspensions and terminations, by type, status and opening date.
WITH notes AS (
    SELECT membership_id, 'cancellation_request' AS type, CASE WHEN status_id = 1 THEN 'closed' ELSE 'open' END AS status,
        CAST(cancel_requested_ts AS DATE) AS opened
    FROM membership WHERE cancel_requested_ts IS NOT NULL
    UNION ALL
    SELECT membership_id, 'suspension', 'open', CAST(modified_utc_ts AS DATE) FROM membership WHERE status_id = 4
    UNION ALL
    SELECT membership_id, 'termination', 'closed', CAST(expiration_ts AS DATE) FROM membership WHERE status_id = 1
)
SELECT type, status, opened, count(DISTINCT membership_id) AS accounts FROM notes
WHERE opened >= DATE '2025-01-01' AND opened < DATE '2026-07-01'
GROUP BY ALL
