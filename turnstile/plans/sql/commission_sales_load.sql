-- Commissionable sales before 2026-06-01: one row per item and distinct commissioned employee.
WITH base AS (
    SELECT i.item_id, i.tran_id, i.product_id, t.post_ts, i.amount, i.quantity,
        list_distinct(list_filter(i.commission_employee_ids, lambda x: x IS NOT NULL)) AS staff
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id
    WHERE t.tran_type_id IN (3, 5) AND t.tran_voided_id IS NULL AND t.post_ts < TIMESTAMP '2026-06-01'
)
SELECT item_id, unnest(staff) AS employee_id, tran_id, product_id, post_ts,
    round(amount / len(staff), 4)::DECIMAL(19,4) AS share,
    round(quantity::DECIMAL(19,4) / len(staff), 4)::DECIMAL(19,4) AS quantity_share
FROM base WHERE len(staff) > 0
