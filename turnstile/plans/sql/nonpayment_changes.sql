-- Accounts terminated for non-payment that later paid, were adjusted or are live again.
WITH npt AS (SELECT * FROM membership WHERE termination_reason_id = 24),
after AS (
    SELECT t.membership_id, count(*) FILTER (WHERE t.tran_type_id = 2) AS payments,
        -coalesce(sum(t.amount) FILTER (WHERE t.tran_type_id = 2), 0) AS paid,
        count(*) FILTER (WHERE t.tran_type_id = 4) AS adjustments,
        coalesce(sum(t.amount) FILTER (WHERE t.tran_type_id = 4), 0) AS adjusted
    FROM tran t JOIN npt n ON n.membership_id = t.membership_id
    WHERE t.tran_voided_id IS NULL AND n.expiration_ts IS NOT NULL AND t.post_ts > n.expiration_ts
    GROUP BY t.membership_id
)
SELECT n.membership_id, n.club_id, n.expiration_ts, coalesce(a.payments, 0) AS payments,
    coalesce(a.paid, 0)::DECIMAL(19,4) AS paid, coalesce(a.adjustments, 0) AS adjustments,
    coalesce(a.adjusted, 0)::DECIMAL(19,4) AS adjusted, n.status_id <> 1 AS reinstated
FROM npt n LEFT JOIN after a ON a.membership_id = n.membership_id
WHERE coalesce(a.payments, 0) > 0 OR coalesce(a.adjustments, 0) > 0 OR n.status_id <> 1
