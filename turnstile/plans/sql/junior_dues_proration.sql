-- Junior dues prorated from the join day for juniors joining in April 2025.
WITH tier AS (SELECT arg_min(list_price, product_id) AS price, arg_min(tax_pct, product_id) AS tax_pct FROM product WHERE category = 'junior_dues'),
j AS (
    SELECT mb.member_id, mb.membership_id, mb.join_date,
        round(tier.price * (30 - day(mb.join_date) + 1) / 30, 4) AS prorated, tier.tax_pct
    FROM member mb JOIN membership m ON m.membership_id = mb.membership_id, tier
    WHERE mb.member_type_id = 4 AND m.status_id <> 1 AND mb.join_date >= DATE '2025-04-01' AND mb.join_date < DATE '2025-05-01'
)
SELECT member_id, membership_id, join_date, prorated::DECIMAL(19,4) AS prorated, round(prorated * tax_pct, 4)::DECIMAL(19,4) AS tax FROM j
