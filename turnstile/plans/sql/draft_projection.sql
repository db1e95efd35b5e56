-- Next draft run's dues and product amounts per home club and tender.
SELECT club_id, coalesce(CAST(eft_payment_type_id AS VARCHAR), 'Undefined') AS tender, count(*) AS accounts,
    coalesce(sum(CASE WHEN eft_payment_type_id IS NOT NULL AND dues_balance > 0 THEN dues_balance END), 0)::DECIMAL(19,4) AS dues,
    coalesce(sum(CASE WHEN eft_payment_type_id IS NOT NULL AND product_balance > 0 THEN product_balance END), 0)::DECIMAL(19,4) AS products
FROM membership
WHERE status_id <> 1 AND (dues_balance > 0 OR product_balance > 0)
GROUP BY ALL
