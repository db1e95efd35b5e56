-- Recurring prices due on the next two assessment dates on or after 2026-06-01.
WITH nextd AS (
    SELECT s.*, CASE WHEN make_date(2026, 6, assessment_day) >= DATE '2026-06-01' THEN make_date(2026, 6, assessment_day)
                     ELSE make_date(2026, 7, assessment_day) END AS d1
    FROM subscription s
),
dated AS (
    SELECT *, d1 AS assessment_date FROM nextd
    UNION ALL
    SELECT *, CAST(d1 + INTERVAL 1 MONTH AS DATE) FROM nextd
)
SELECT d.subscription_id, d.membership_id, d.product_id, d.assessment_date, d.price
FROM dated d LEFT JOIN membership m ON m.membership_id = d.membership_id
WHERE d.activation_ts <= d.assessment_date
    AND (d.termination_ts IS NULL OR d.termination_ts > d.assessment_date)
    AND NOT coalesce(d.hold_begin_ts <= d.assessment_date AND (d.hold_end_ts IS NULL OR d.hold_end_ts > d.assessment_date), false)
    AND (m.expiration_ts IS NULL OR m.expiration_ts > d.assessment_date)
