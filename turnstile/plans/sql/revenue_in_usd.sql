-- Monthly revenue per posting club over all clubs (they use two currencies, so USD reports).
WITH links AS (
    SELECT tran_id, unnest(refunded_tran_ids) AS oid FROM tran WHERE tran_type_id = 5 AND tran_voided_id IS NULL
),
orig AS (
    SELECT l.tran_id, min(o.tran_id) AS original_tran_id FROM links l JOIN tran o ON o.tran_id = l.oid GROUP BY l.tran_id
),
items AS (
    SELECT i.item_id, t.tran_id, t.membership_id, t.member_id, i.product_id, t.tran_type_id, t.reason_id, t.post_ts,
        t.employee_id, t.drawer_activity_id, t.club_id AS tran_club_id, i.quantity, i.amount, i.tax, i.discount,
        i.commission_employee_ids,
        CASE WHEN t.club_id = 13 THEN m.club_id
             WHEN t.club_id = 9999 THEN coalesce(i.club_id, 9999)
             WHEN t.tran_type_id = 5 THEN
                 CASE WHEN t.reason_id = 108 OR ot.club_id = 13 THEN m.club_id
                      WHEN o.original_tran_id IS NULL THEN t.club_id
                      ELSE ot.club_id END
             ELSE t.club_id END AS posting_club_id
    FROM tran t
    JOIN tran_item i ON i.tran_id = t.tran_id
    LEFT JOIN membership m ON m.membership_id = t.membership_id
    LEFT JOIN orig o ON o.tran_id = t.tran_id
    LEFT JOIN tran ot ON ot.tran_id = o.original_tran_id
    WHERE t.tran_type_id IN (1, 3, 4, 5) AND t.tran_voided_id IS NULL
),
lines AS (
    SELECT posting_club_id, CAST(date_trunc('month', post_ts) AS DATE) AS month, c.currency, amount,
        round(amount * c.plan_usd_rate, 4) AS usd
    FROM items LEFT JOIN club c ON c.club_id = items.posting_club_id
    WHERE post_ts >= TIMESTAMP '2025-01-01' AND post_ts < TIMESTAMP '2026-07-01'
),
reporting AS (SELECT CASE WHEN count(DISTINCT currency) = 1 THEN min(currency) ELSE 'USD' END AS rc FROM club)
SELECT posting_club_id, month, currency, rc AS reporting_currency, sum(amount)::DECIMAL(19,4) AS local,
    (CASE WHEN currency = rc THEN sum(amount) ELSE sum(usd) END)::DECIMAL(19,4) AS reporting,
    sum(usd)::DECIMAL(19,4) AS usd
FROM lines, reporting
GROUP BY posting_club_id, month, currency, rc
