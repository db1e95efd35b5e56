-- Returned drafts and automated adjustments other than reason 75 in [2025-01-01, 2026-07-01).
WITH rows_ AS (
    SELECT 'return' AS kind, draft_id AS id, membership_id, draft_ts AS ts,
        dues_amount + coalesce(products_amount, 0) AS amount, return_code_id AS code
    FROM draft WHERE status_id = 2 AND draft_ts >= TIMESTAMP '2025-01-01' AND draft_ts < TIMESTAMP '2026-07-01'
    UNION ALL
    SELECT 'chargeback', tran_id, membership_id, post_ts, amount, NULL
    FROM tran WHERE tran_type_id = 4 AND tran_voided_id IS NULL AND employee_id = -2 AND reason_id <> 75
        AND post_ts >= TIMESTAMP '2025-01-01' AND post_ts < TIMESTAMP '2026-07-01'
)
SELECT kind, id, r.membership_id, m.club_id, ts, amount::DECIMAL(19,4) AS amount, code::INTEGER AS code
FROM rows_ r LEFT JOIN membership m ON m.membership_id = r.membership_id
