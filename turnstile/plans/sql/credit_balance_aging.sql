-- Accounts holding a credit, aged by their last activity before 2026-06-01.
WITH last AS (
    SELECT membership_id, max(post_ts) AS last_activity FROM tran
    WHERE tran_voided_id IS NULL AND post_ts < TIMESTAMP '2026-06-01' GROUP BY membership_id
)
SELECT m.membership_id, m.club_id, (m.dues_balance + m.product_balance)::DECIMAL(19,4) AS credit, l.last_activity,
    CASE WHEN l.last_activity IS NULL THEN '90+'
         WHEN date_diff('day', CAST(l.last_activity AS DATE), DATE '2026-06-01') <= 30 THEN '0-30'
         WHEN date_diff('day', CAST(l.last_activity AS DATE), DATE '2026-06-01') <= 60 THEN '31-60'
         WHEN date_diff('day', CAST(l.last_activity AS DATE), DATE '2026-06-01') <= 90 THEN '61-90'
         ELSE '90+' END AS bucket
FROM membership m LEFT JOIN last l ON l.membership_id = m.membership_id
WHERE m.dues_balance + m.product_balance < 0
