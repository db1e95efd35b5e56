-- Daily amount and signed quantity per club, product and type from closed drawers, before 2026-06-01.
SELECT CAST(t.post_ts AS DATE) AS post_date, t.club_id, i.product_id, t.tran_type_id,
    sum(i.amount)::DECIMAL(19,4) AS amount, sum(i.quantity)::BIGINT AS quantity
FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN drawer d ON d.drawer_activity_id = t.drawer_activity_id
WHERE t.tran_voided_id IS NULL AND d.status_id = 3 AND t.post_ts < TIMESTAMP '2026-06-01'
GROUP BY ALL
