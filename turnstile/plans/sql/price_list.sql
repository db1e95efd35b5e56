-- Price list per displayed club and product with the price including tax.
SELECT c.club_id, p.product_id, trim(p.description) AS description, p.list_price::DECIMAL(19,4) AS price, p.tax_pct,
    round(p.list_price * (1 + p.tax_pct), 4)::DECIMAL(19,4) AS price_with_tax
FROM club c CROSS JOIN product p WHERE c.display
