-- Integrity violations: shared payment details, accounts without a primary or a known club, items of unknown products.
SELECT 'shared_payment_detail' AS "check", membership_id AS id, eft_token AS detail FROM membership
WHERE eft_token IN (SELECT eft_token FROM membership WHERE eft_token IS NOT NULL GROUP BY eft_token HAVING count(DISTINCT membership_id) > 1)
UNION ALL
SELECT 'account_without_primary', membership_id, NULL FROM membership
WHERE membership_id NOT IN (SELECT membership_id FROM member WHERE member_type_id = 1 AND membership_id IS NOT NULL)
UNION ALL
SELECT 'unknown_club', membership_id, CAST(club_id AS VARCHAR) FROM membership WHERE club_id NOT IN (SELECT club_id FROM club)
UNION ALL
SELECT 'unknown_product', item_id, NULL FROM tran_item WHERE product_id NOT IN (SELECT product_id FROM product)
