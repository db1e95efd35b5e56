-- Subscriptions starting one or two days after the same member's previous one ended.
SELECT p.member_id, p.subscription_id AS previous_id, n.subscription_id AS next_id, p.product_id AS previous_product_id,
    n.product_id AS next_product_id,
    CAST(date_diff('day', CAST(p.termination_ts AS DATE), CAST(n.activation_ts AS DATE)) AS INTEGER) AS gap_days
FROM subscription p JOIN subscription n ON n.member_id = p.member_id AND n.subscription_id <> p.subscription_id
WHERE p.member_id IS NOT NULL
    AND date_diff('day', CAST(p.termination_ts AS DATE), CAST(n.activation_ts AS DATE)) IN (1, 2)
