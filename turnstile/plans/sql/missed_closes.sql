-- Last close of each club drawer among sessions opened since 2026-03-01, flagged when before 2026-06-01.
SELECT club_id, drawer_id, max(close_ts) FILTER (WHERE status_id = 3) AS last_close,
    coalesce(max(close_ts) FILTER (WHERE status_id = 3) < TIMESTAMP '2026-06-01', true) AS missed
FROM drawer WHERE open_ts >= TIMESTAMP '2026-03-01'
GROUP BY club_id, drawer_id
