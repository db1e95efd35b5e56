-- Item and tender lines of every drawer session, voided lines flagged.
SELECT t.drawer_activity_id, 'item' AS line_type, i.item_id AS line_id, t.tran_id, t.tran_type_id, t.payment_type_id,
    (i.amount + i.tax)::DECIMAL(19,4) AS amount, t.tran_voided_id IS NOT NULL AS voided
FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN drawer d ON d.drawer_activity_id = t.drawer_activity_id
UNION ALL
SELECT t.drawer_activity_id, 'tender', t.tran_id, t.tran_id, t.tran_type_id, t.payment_type_id, t.amount,
    t.tran_voided_id IS NOT NULL
FROM tran t JOIN drawer d ON d.drawer_activity_id = t.drawer_activity_id
WHERE t.payment_type_id IS NOT NULL
