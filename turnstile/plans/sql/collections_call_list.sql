-- Debtors at 2026-06-01 with their 120-day charges, payments, adjustments and latest return code.
WITH recent AS (
    SELECT membership_id,
        coalesce(sum(amount) FILTER (WHERE tran_type_id = 1), 0) AS assessed,
        -coalesce(sum(amount) FILTER (WHERE tran_type_id = 2), 0) AS paid,
        coalesce(sum(amount) FILTER (WHERE tran_type_id = 4), 0) AS adjusted
    FROM tran WHERE tran_voided_id IS NULL
        AND post_ts >= TIMESTAMP '2026-06-01' - INTERVAL 120 DAY AND post_ts < TIMESTAMP '2026-06-01'
    GROUP BY membership_id
),
returns AS (
    SELECT membership_id, arg_max(return_code_id, (draft_ts, draft_id)) AS last_return_code
    FROM draft WHERE status_id = 2 GROUP BY membership_id
)
SELECT m.membership_id, m.club_id, (m.dues_balance + m.product_balance)::DECIMAL(19,4) AS balance,
    coalesce(r.assessed, 0)::DECIMAL(19,4) AS assessed, coalesce(r.paid, 0)::DECIMAL(19,4) AS paid,
    coalesce(r.adjusted, 0)::DECIMAL(19,4) AS adjusted, x.last_return_code
FROM membership m LEFT JOIN recent r ON r.membership_id = m.membership_id LEFT JOIN returns x ON x.membership_id = m.membership_id
WHERE m.dues_balance + m.product_balance > 0 AND m.status_id <> 1
