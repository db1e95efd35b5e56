-- Commissioned sale and refund items in [2025-01-01, 2026-07-01) split equally among distinct staff;
-- enrolment fees within three days of the account's creation go to its advisor.
WITH base AS (
    SELECT i.item_id, i.product_id, i.amount, i.quantity, t.post_ts, m.created_ts, m.advisor_id, p.category,
        list_distinct(list_filter(i.commission_employee_ids, lambda x: x IS NOT NULL)) AS staff
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id
    LEFT JOIN product p ON p.product_id = i.product_id
    LEFT JOIN membership m ON m.membership_id = t.membership_id
    WHERE t.tran_type_id IN (3, 5) AND t.tran_voided_id IS NULL AND len(i.commission_employee_ids) > 0
        AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
),
assigned AS (
    SELECT *, CASE WHEN category = 'enrollment_fee' AND date_diff('day', CAST(created_ts AS DATE), CAST(post_ts AS DATE)) BETWEEN 0 AND 3
                   THEN [advisor_id] ELSE staff END AS who
    FROM base
)
SELECT item_id, unnest(who) AS employee_id, product_id,
    round(amount / len(who), 4)::DECIMAL(19,4) AS share,
    round(quantity::DECIMAL(19,4) / len(who), 4)::DECIMAL(19,4) AS quantity_share
FROM assigned WHERE len(who) > 0
