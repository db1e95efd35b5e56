-- Terminated, idle accounts owing nothing with no live subscription but stored payment details, at 2026-06-01.
WITH last AS (
    SELECT membership_id, max(post_ts) AS last_tran,
        bool_or(post_ts >= TIMESTAMP '2025-12-01' AND post_ts < TIMESTAMP '2026-06-01') AS recent
    FROM tran WHERE tran_voided_id IS NULL GROUP BY membership_id
)
SELECT m.membership_id, m.club_id, m.expiration_ts, l.last_tran
FROM membership m LEFT JOIN last l ON l.membership_id = m.membership_id
WHERE m.status_id = 1 AND m.expiration_ts < TIMESTAMP '2025-12-01' AND m.dues_balance = 0 AND m.product_balance = 0
    AND m.eft_token IS NOT NULL AND NOT coalesce(l.recent, false)
    AND m.membership_id NOT IN (
        SELECT membership_id FROM subscription WHERE termination_ts IS NULL OR termination_ts > TIMESTAMP '2026-06-01'
    )
