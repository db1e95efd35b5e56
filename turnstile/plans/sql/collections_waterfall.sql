-- Payments of May 2026 (from the 2nd) applied in time order to each account's opening delinquent balance.
WITH closed_charges AS (
    SELECT t.membership_id,
        CASE WHEN t.reason_id = 114 AND NOT coalesce(p.assess_as_dues, false) THEN 'products' ELSE 'dues' END AS category,
        i.item_id, i.product_id, t.post_ts, i.amount + i.tax AS charge
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN drawer d ON d.drawer_activity_id = t.drawer_activity_id
    LEFT JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 1 AND t.tran_voided_id IS NULL AND d.status_id = 3
        AND t.post_ts >= TIMESTAMP '2026-05-01' - INTERVAL 120 DAY AND t.post_ts < TIMESTAMP '2026-05-01'
),
balances AS (
    SELECT membership_id, 'dues' AS category, dues_balance AS balance FROM membership
    UNION ALL
    SELECT membership_id, 'products', product_balance FROM membership
),
ordered AS (
    SELECT c.*, b.balance,
        coalesce(sum(charge) OVER (PARTITION BY c.membership_id, c.category ORDER BY post_ts DESC, item_id DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev
    FROM closed_charges c JOIN balances b ON b.membership_id = c.membership_id AND b.category = c.category
    WHERE b.balance > 0
),
peaked AS (
    SELECT *, max(prev) OVER (PARTITION BY membership_id, category ORDER BY post_ts DESC, item_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM ordered
),
allocated AS (
    SELECT membership_id, category, item_id, product_id, post_ts, least(charge, balance - prev) AS amount
    FROM peaked WHERE peak < balance
),
remainders AS (
    SELECT b.membership_id, b.category, NULL::BIGINT AS item_id, NULL::BIGINT AS product_id, NULL::TIMESTAMP AS post_ts,
        CASE WHEN b.balance < 0 THEN b.balance ELSE b.balance - coalesce(a.taken, 0) END AS amount
    FROM balances b LEFT JOIN (SELECT membership_id, category, sum(amount) AS taken FROM allocated GROUP BY ALL) a
        ON a.membership_id = b.membership_id AND a.category = b.category
    WHERE b.balance <> 0
),
open_items AS (
    SELECT * FROM allocated
    UNION ALL
    SELECT * FROM remainders WHERE amount <> 0
),
opening AS (SELECT membership_id, sum(amount) AS opening FROM open_items WHERE amount > 0 GROUP BY membership_id),
pays AS (
    SELECT t.membership_id, t.tran_id, t.post_ts, t.employee_id, -t.amount AS paid, o.opening
    FROM tran t JOIN opening o ON o.membership_id = t.membership_id
    WHERE t.tran_type_id = 2 AND t.tran_voided_id IS NULL
        AND t.post_ts >= TIMESTAMP '2026-05-02' AND t.post_ts < TIMESTAMP '2026-06-01'
),
run AS (
    SELECT *, coalesce(sum(greatest(paid, 0)) OVER (PARTITION BY membership_id ORDER BY post_ts, tran_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM pays
)
SELECT membership_id, tran_id,
    CASE WHEN employee_id = -2 THEN 'draft' WHEN employee_id = -6 THEN 'online' ELSE 'desk' END AS channel,
    greatest(least(greatest(paid, 0), opening - before), 0)::DECIMAL(19,4) AS collected
FROM run WHERE greatest(least(greatest(paid, 0), opening - before), 0) > 0
