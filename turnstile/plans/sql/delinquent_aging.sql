-- Positive open items at 2026-06-01 of accounts with a qualifying draft in the 45 days before, by age bucket.
WITH closed_charges AS (
    SELECT t.membership_id,
        CASE WHEN t.reason_id = 114 AND NOT coalesce(p.assess_as_dues, false) THEN 'products' ELSE 'dues' END AS category,
        i.item_id, i.product_id, t.post_ts, i.amount + i.tax AS charge
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id JOIN drawer d ON d.drawer_activity_id = t.drawer_activity_id
    LEFT JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id = 1 AND t.tran_voided_id IS NULL AND d.status_id = 3
        AND t.post_ts >= TIMESTAMP '2026-06-01' - INTERVAL 120 DAY AND t.post_ts < TIMESTAMP '2026-06-01'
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
drafts AS (
    SELECT d.membership_id,
        bool_or(d.dues_amount >= 15 OR (m.dues_price <> 0 AND d.dues_amount >= m.dues_price)) AS dues_ok,
        bool_or(d.products_amount IS NOT NULL) AS products_ok
    FROM draft d JOIN membership m ON m.membership_id = d.membership_id
    WHERE d.draft_ts >= TIMESTAMP '2026-06-01' - INTERVAL 45 DAY AND d.draft_ts < TIMESTAMP '2026-06-01'
    GROUP BY d.membership_id
),
aged AS (
    SELECT o.*, CASE WHEN o.item_id IS NULL THEN 999
                     ELSE date_diff('day', CAST(o.post_ts AS DATE), DATE '2026-06-01') END AS age
    FROM open_items o JOIN drafts d ON d.membership_id = o.membership_id
    WHERE o.amount > 0 AND ((o.category = 'dues' AND d.dues_ok) OR (o.category = 'products' AND d.products_ok))
),
b AS (
    SELECT membership_id, category,
        coalesce(sum(amount) FILTER (WHERE age <= 30), 0) AS b0_30,
        coalesce(sum(amount) FILTER (WHERE age > 30 AND age <= 60), 0) AS b31_60,
        coalesce(sum(amount) FILTER (WHERE age > 60 AND age <= 90), 0) AS b61_90,
        coalesce(sum(amount) FILTER (WHERE age > 90 AND age <= 120), 0) AS b91_120,
        coalesce(sum(amount) FILTER (WHERE age > 120), 0) AS b120_plus
    FROM aged GROUP BY ALL
)
SELECT b.membership_id, m.club_id, category, b0_30::DECIMAL(19,4) AS b0_30, b31_60::DECIMAL(19,4) AS b31_60,
    b61_90::DECIMAL(19,4) AS b61_90, b91_120::DECIMAL(19,4) AS b91_120, b120_plus::DECIMAL(19,4) AS b120_plus,
    (b0_30 + b31_60 + b61_90 + b91_120 + b120_plus)::DECIMAL(19,4) AS total
FROM b JOIN membership m ON m.membership_id = b.membership_id
