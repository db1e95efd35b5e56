-- Active accounts owing at least two months of dues less five at 2026-06-01.
SELECT membership_id, club_id, dues_price, dues_balance,
    CAST(dues_balance AS DOUBLE) / CAST(dues_price AS DOUBLE) AS months_owed
FROM membership
WHERE status_id IN (2, 4) AND activation_ts < TIMESTAMP '2026-06-01' AND dues_price > 0
    AND dues_balance >= 2 * dues_price - 5
