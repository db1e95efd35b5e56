-- Expected cash, check and card per closed drawer against the counted amounts.
WITH taken AS (
    SELECT t.drawer_activity_id,
        CASE WHEN t.payment_type_id = 1 THEN 'cash' WHEN t.payment_type_id = 2 THEN 'check'
             WHEN t.payment_type_id IN (4, 5, 6) THEN 'card' END AS tender,
        CASE WHEN t.tran_type_id = 3 THEN t.amount WHEN t.tran_type_id IN (2, 5) THEN -t.amount ELSE 0 END
            - CASE WHEN t.payment_type_id = 1 THEN coalesce(t.change_amount, 0) ELSE 0 END AS money_in
    FROM tran t WHERE t.tran_voided_id IS NULL AND t.payment_type_id IS NOT NULL
),
expected AS (SELECT drawer_activity_id, tender, sum(money_in) AS expected FROM taken WHERE tender IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT d.drawer_activity_id, d.club_id, x.tender,
        CASE x.tender WHEN 'cash' THEN d.counted_cash WHEN 'check' THEN d.counted_check ELSE d.counted_card END AS counted
    FROM drawer d CROSS JOIN (VALUES ('cash'), ('check'), ('card')) x(tender)
    WHERE d.status_id = 3
)
SELECT g.drawer_activity_id, g.club_id, g.tender, coalesce(e.expected, 0)::DECIMAL(19,4) AS expected, g.counted,
    (g.counted - coalesce(e.expected, 0))::DECIMAL(19,4) AS over_short
FROM grid g LEFT JOIN expected e ON e.drawer_activity_id = g.drawer_activity_id AND e.tender = g.tender
