-- Dues expected at the 2026-07-01 assessment per club and plan.
SELECT club_id, type_id, count(*) AS accounts, sum(dues_price)::DECIMAL(19,4) AS projected
FROM membership
WHERE activation_ts < TIMESTAMP '2026-07-01' AND status_id <> 1
    AND (expiration_ts IS NULL OR expiration_ts > TIMESTAMP '2026-07-01') AND dues_price > 0
GROUP BY club_id, type_id
