-- Sold items in [2025-01-01, 2026-07-01) whose unit price differs from the non-zero list price.
WITH priced AS (
    SELECT i.item_id, t.tran_id, t.club_id, t.employee_id, i.product_id, p.list_price,
        round((i.amount + coalesce(i.discount, 0)) / i.quantity, 4)::DECIMAL(19,4) AS unit_price
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND i.quantity <> 0 AND p.list_price <> 0
        AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
)
SELECT item_id, tran_id, club_id, employee_id, product_id, unit_price, list_price,
    (unit_price - list_price)::DECIMAL(19,4) AS variance,
    CAST(unit_price - list_price AS DOUBLE) / CAST(list_price AS DOUBLE) AS variance_pct
FROM priced WHERE unit_price <> list_price
