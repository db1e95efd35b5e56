-- Accounts and dues at the start of May 2026, new, terminated, pending and at its end, per club and plan.
WITH f AS (
    SELECT club_id, type_id, dues_price,
        activation_ts <= TIMESTAMP '2026-05-01' AND (expiration_ts IS NULL OR expiration_ts > TIMESTAMP '2026-05-01') AS o,
        activation_ts >= TIMESTAMP '2026-05-01' AND activation_ts < TIMESTAMP '2026-06-01' AS n,
        expiration_ts >= TIMESTAMP '2026-05-01' AND expiration_ts < TIMESTAMP '2026-06-01' AS x,
        activation_ts <= TIMESTAMP '2026-06-01' AND (expiration_ts IS NULL OR expiration_ts > TIMESTAMP '2026-06-01') AS c,
        status_id = 3 AND expiration_ts >= TIMESTAMP '2026-06-01' AS p
    FROM membership
)
SELECT club_id, type_id, count(*) FILTER (WHERE o) AS opening, count(*) FILTER (WHERE n) AS new,
    count(*) FILTER (WHERE x) AS terminated, count(*) FILTER (WHERE c) AS closing, count(*) FILTER (WHERE p) AS pending,
    coalesce(sum(dues_price) FILTER (WHERE o), 0)::DECIMAL(19,4) AS opening_dues,
    coalesce(sum(dues_price) FILTER (WHERE c), 0)::DECIMAL(19,4) AS closing_dues
FROM f GROUP BY club_id, type_id
HAVING count(*) FILTER (WHERE o OR n OR x OR c OR p) > 0
