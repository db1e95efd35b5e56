-- Approved May 2026 drafts' product amounts spread equally over the account's non-dues charges of the month.
WITH drafts AS (
    SELECT draft_id, membership_id, products_amount FROM draft
    WHERE status_id = 3 AND products_amount > 0 AND draft_ts >= TIMESTAMP '2026-05-01' AND draft_ts < TIMESTAMP '2026-06-01'
),
charges AS (
    SELECT t.membership_id, i.item_id, i.product_id
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 1 AND t.tran_voided_id IS NULL AND p.category NOT IN ('dues', 'junior_dues')
        AND t.post_ts >= TIMESTAMP '2026-05-01' AND t.post_ts < TIMESTAMP '2026-06-01'
),
n AS (SELECT membership_id, count(*) AS n FROM charges GROUP BY membership_id)
SELECT d.draft_id, d.membership_id, c.item_id, c.product_id,
    round(d.products_amount / coalesce(n.n, 1), 4)::DECIMAL(19,4) AS amount
FROM drafts d LEFT JOIN n ON n.membership_id = d.membership_id LEFT JOIN charges c ON c.membership_id = d.membership_id
