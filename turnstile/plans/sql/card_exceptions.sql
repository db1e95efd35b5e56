-- Card-tendered transactions in [2025-01-01, 2026-07-01) needing follow-up: voided authorisations, refunds, zero tickets.
SELECT tran_id,
    CASE WHEN tran_voided_id IS NOT NULL THEN 'voided_authorisation' WHEN tran_type_id = 5 THEN 'card_refund'
         WHEN amount = 0 THEN 'zero_ticket' END AS kind,
    club_id, payment_type_id, CAST(post_ts AS DATE) AS batch_date, post_ts, amount
FROM tran
WHERE payment_type_id IN (4, 5, 6) AND post_ts >= TIMESTAMP '2025-01-01' AND post_ts < TIMESTAMP '2026-07-01'
    AND (tran_voided_id IS NOT NULL OR tran_type_id = 5 OR amount = 0)
