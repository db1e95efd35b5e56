-- Counted tender totals per club and close date of closed drawers in [2025-01-01, 2026-07-01).
SELECT club_id, CAST(close_ts AS DATE) AS close_date, count(*) AS drawers,
    sum(coalesce(counted_cash, 0))::DECIMAL(19,4) AS cash, sum(coalesce(counted_check, 0))::DECIMAL(19,4) AS "check",
    sum(coalesce(counted_card, 0))::DECIMAL(19,4) AS card
FROM drawer WHERE status_id = 3 AND close_ts >= TIMESTAMP '2025-01-01' AND close_ts < TIMESTAMP '2026-07-01'
GROUP BY ALL
