-- Each subscription's state at 2026-06-01.
SELECT subscription_id, membership_id, product_id,
    CASE WHEN activation_ts > TIMESTAMP '2026-06-01' THEN 'not_started'
         WHEN termination_ts <= TIMESTAMP '2026-06-01' THEN 'ended'
         WHEN hold_begin_ts <= TIMESTAMP '2026-06-01' AND (hold_end_ts IS NULL OR hold_end_ts > TIMESTAMP '2026-06-01') THEN 'on_hold'
         WHEN termination_ts < TIMESTAMP '2026-07-01' THEN 'ending_this_month'
         WHEN termination_ts IS NOT NULL THEN 'ending_later'
         ELSE 'active' END AS status
FROM subscription
