-- Twelve-month attrition per company programme up to 2026-06-30 23:59:59, with a company-wide row.
WITH acc AS (SELECT * FROM membership WHERE company_id IS NOT NULL),
starts AS (SELECT unnest(range(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS t),
act AS (
    SELECT a.membership_id, a.company_id, count(s.t) AS months_active
    FROM acc a LEFT JOIN starts s ON a.activation_ts <= s.t AND (a.expiration_ts IS NULL OR a.expiration_ts > s.t)
    GROUP BY ALL
),
per AS (
    SELECT a.company_id, a.membership_id, x.months_active,
        a.expiration_ts >= TIMESTAMP '2025-07-01' AND a.expiration_ts <= TIMESTAMP '2026-06-30 23:59:59' AS expired
    FROM acc a JOIN act x ON x.membership_id = a.membership_id
),
g AS (
    SELECT company_id, count(*) FILTER (WHERE expired) AS expirations, sum(months_active) / 12.0 AS average FROM per GROUP BY company_id
    UNION ALL
    SELECT NULL, count(*) FILTER (WHERE expired), sum(months_active) / 12.0 FROM per
)
SELECT company_id, expirations, CAST(average AS DOUBLE) AS average,
    CASE WHEN average <> 0 THEN expirations / CAST(average AS DOUBLE) END AS rate
FROM g
