-- New company-programme accounts per month of 2024, as twelve columns.
SELECT company_id,
    count(*) FILTER (WHERE month(created_ts) = 1) AS m01, count(*) FILTER (WHERE month(created_ts) = 2) AS m02,
    count(*) FILTER (WHERE month(created_ts) = 3) AS m03, count(*) FILTER (WHERE month(created_ts) = 4) AS m04,
    count(*) FILTER (WHERE month(created_ts) = 5) AS m05, count(*) FILTER (WHERE month(created_ts) = 6) AS m06,
    count(*) FILTER (WHERE month(created_ts) = 7) AS m07, count(*) FILTER (WHERE month(created_ts) = 8) AS m08,
    count(*) FILTER (WHERE month(created_ts) = 9) AS m09, count(*) FILTER (WHERE month(created_ts) = 10) AS m10,
    count(*) FILTER (WHERE month(created_ts) = 11) AS m11, count(*) FILTER (WHERE month(created_ts) = 12) AS m12,
    count(*) AS total
FROM membership WHERE company_id IS NOT NULL AND created_ts >= TIMESTAMP '2024-01-01' AND created_ts < TIMESTAMP '2025-01-01'
GROUP BY company_id
