-- Drafts per day, region and tender in [2025-01-01, 2026-07-01).
SELECT CAST(d.draft_ts AS DATE) AS draft_date, c.region_id, d.payment_type_id, count(*) AS drafts,
    sum(d.dues_amount + coalesce(d.products_amount, 0))::DECIMAL(19,4) AS amount,
    count(*) FILTER (WHERE d.status_id = 3) AS approved,
    coalesce(sum(d.dues_amount + coalesce(d.products_amount, 0)) FILTER (WHERE d.status_id = 3), 0)::DECIMAL(19,4) AS approved_amount,
    count(*) FILTER (WHERE d.status_id = 2) AS returned,
    coalesce(sum(d.dues_amount + coalesce(d.products_amount, 0)) FILTER (WHERE d.status_id = 2), 0)::DECIMAL(19,4) AS returned_amount
FROM draft d LEFT JOIN membership m ON m.membership_id = d.membership_id LEFT JOIN club c ON c.club_id = m.club_id
WHERE d.draft_ts >= TIMESTAMP '2025-01-01' AND d.draft_ts < TIMESTAMP '2026-07-01'
GROUP BY ALL
