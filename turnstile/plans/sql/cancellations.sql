-- Cancellation requests and terminations per club and reason in [2025-01-01, 2026-07-01).
WITH f AS (
    SELECT club_id, termination_reason_id, dues_price,
        cancel_requested_ts >= TIMESTAMP '2025-01-01' AND cancel_requested_ts < TIMESTAMP '2026-07-01' AS req,
        status_id = 1 AND expiration_ts >= TIMESTAMP '2025-01-01' AND expiration_ts < TIMESTAMP '2026-07-01' AS term
    FROM membership
)
SELECT club_id, termination_reason_id, count(*) FILTER (WHERE req) AS requests, count(*) FILTER (WHERE term) AS terminations,
    coalesce(sum(dues_price) FILTER (WHERE term), 0)::DECIMAL(19,4) AS dues_lost
FROM f WHERE req OR term GROUP BY ALL
