-- Active drafting accounts whose stored card expires in May 2026.
SELECT membership_id, club_id, eft_payment_type_id, eft_card_expiry FROM membership
WHERE status_id <> 1 AND eft_payment_type_id IN (4, 5, 6)
    AND eft_card_expiry >= DATE '2026-05-01' AND eft_card_expiry < DATE '2026-06-01'
