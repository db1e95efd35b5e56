-- May 2026's first draft day per club: drafted, declined, recovered before 2026-06-01 and unrecovered.
WITH first_day AS (
    SELECT min(CAST(draft_ts AS DATE)) AS d FROM draft
    WHERE draft_ts >= TIMESTAMP '2026-05-01' AND draft_ts < TIMESTAMP '2026-06-01'
),
day_drafts AS (
    SELECT dr.*, dr.dues_amount + coalesce(dr.products_amount, 0) AS amt, m.club_id
    FROM draft dr JOIN first_day f ON CAST(dr.draft_ts AS DATE) = f.d LEFT JOIN membership m ON m.membership_id = dr.membership_id
),
declined AS (
    SELECT membership_id, club_id, sum(amt) AS declined_amount, min(draft_ts) AS drafted_at
    FROM day_drafts WHERE status_id = 2 GROUP BY ALL
),
paid AS (
    SELECT d.membership_id, -sum(t.amount) AS paid
    FROM declined d JOIN tran t ON t.membership_id = d.membership_id
    WHERE t.tran_type_id = 2 AND t.tran_voided_id IS NULL AND t.post_ts > d.drafted_at AND t.post_ts < TIMESTAMP '2026-06-01'
    GROUP BY d.membership_id
),
acc AS (
    SELECT d.club_id, count(*) FILTER (WHERE coalesce(p.paid, 0) >= d.declined_amount) AS recovered,
        coalesce(sum(d.declined_amount) FILTER (WHERE coalesce(p.paid, 0) < d.declined_amount), 0) AS unrecovered_amount
    FROM declined d LEFT JOIN paid p ON p.membership_id = d.membership_id GROUP BY d.club_id
),
drafted AS (
    SELECT club_id, count(*) AS drafted, sum(amt) AS drafted_amount, count(*) FILTER (WHERE status_id = 2) AS declined,
        coalesce(sum(amt) FILTER (WHERE status_id = 2), 0) AS declined_amount
    FROM day_drafts GROUP BY club_id
)
SELECT d.club_id, drafted, drafted_amount::DECIMAL(19,4) AS drafted_amount, declined, declined_amount::DECIMAL(19,4) AS declined_amount,
    coalesce(a.recovered, 0) AS recovered, coalesce(a.unrecovered_amount, 0)::DECIMAL(19,4) AS unrecovered_amount
FROM drafted d LEFT JOIN acc a ON a.club_id IS NOT DISTINCT FROM d.club_id
