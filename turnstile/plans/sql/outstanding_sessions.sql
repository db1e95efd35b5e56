-- Sessions and money left at 2026-06-01 on packages neither used up nor voided.
WITH pk AS (
    SELECT i.item_id AS package_item_id, t.member_id, t.membership_id, i.product_id, i.amount,
        i.quantity * p.sessions_per_unit AS sold
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 3 AND t.tran_voided_id IS NULL AND p.is_package AND t.post_ts < TIMESTAMP '2026-06-01'
),
used AS (SELECT package_item_id, count(*) AS used FROM package_session WHERE delivered_ts < TIMESTAMP '2026-06-01' GROUP BY ALL),
bal AS (SELECT pk.*, coalesce(u.used, 0) AS used, pk.sold - coalesce(u.used, 0) AS left_ FROM pk LEFT JOIN used u USING (package_item_id))
SELECT package_item_id, member_id, product_id, sold::BIGINT AS sold, used::BIGINT AS used, left_::BIGINT AS "left",
    round(amount * left_ / sold, 4)::DECIMAL(19,4) AS value_left
FROM bal WHERE left_ > 0
