-- Automated dues and tax assessed per club and plan in [2025-01-01, 2026-07-01).
SELECT t.club_id, m.type_id,
    count(DISTINCT t.membership_id) FILTER (WHERE t.reason_id IN (28, 254)) AS accounts,
    sum(i.amount)::DECIMAL(19,4) AS dues, sum(i.tax)::DECIMAL(19,4) AS tax,
    coalesce(sum(i.amount) FILTER (WHERE t.reason_id = 125), 0)::DECIMAL(19,4) AS junior_dues
FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id LEFT JOIN membership m ON m.membership_id = t.membership_id
WHERE t.tran_type_id = 1 AND t.tran_voided_id IS NULL AND t.employee_id = -2 AND t.reason_id IN (28, 254, 125)
    AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
GROUP BY t.club_id, m.type_id
