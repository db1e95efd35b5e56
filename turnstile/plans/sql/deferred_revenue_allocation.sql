-- Revenue recognised in May 2026 per posting club and product.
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
sales AS (
    SELECT posting_club_id, product_id, CAST(date_trunc('month', post_ts) AS DATE) AS sale_month, sum(amount) AS s
    FROM items WHERE tran_type_id IN (3, 5) GROUP BY ALL
),
fan AS (
    SELECT s.*, p.recognition_months AS n, unnest(range(0, greatest(p.recognition_months, 1))) AS k
    FROM sales s JOIN product p ON p.product_id = s.product_id
),
shares AS (
    SELECT posting_club_id, product_id, sale_month, CAST(sale_month + to_months(k) AS DATE) AS month, k, s,
        CASE WHEN n > 0 THEN round(s / n, 4) ELSE s END AS share
    FROM fan
)
SELECT posting_club_id, product_id, sum(share)::DECIMAL(19,4) AS recognised,
    coalesce(sum(CASE WHEN k = 0 THEN s END), 0)::DECIMAL(19,4) AS current_sales,
    coalesce(sum(CASE WHEN k > 0 THEN share END), 0)::DECIMAL(19,4) AS prior_sales_recognised
FROM shares WHERE month = DATE '2026-05-01'
GROUP BY posting_club_id, product_id
