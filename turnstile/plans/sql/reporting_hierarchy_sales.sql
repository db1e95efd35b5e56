-- Sales per club and product group from January 2025 to June 2026 under the hierarchy in force on 2026-06-30.
WITH links AS (
    SELECT tran_id, unnest(refunded_tran_ids) AS oid FROM tran WHERE tran_type_id = 5 AND tran_voided_id IS NULL
),
orig AS (
    SELECT l.tran_id, min(o.tran_id) AS original_tran_id FROM links l JOIN tran o ON o.tran_id = l.oid GROUP BY l.tran_id
),
items AS (
    SELECT i.item_id, t.tran_id, t.membership_id, t.member_id, i.product_id, t.tran_type_id, t.reason_id, t.post_ts,
        t.employee_id, t.drawer_activity_id, t.club_id AS tran_club_id, i.quantity, i.amount, i.tax, i.discount,
        i.commission_employee_ids,
        CASE WHEN t.club_id = 13 THEN m.club_id
             WHEN t.club_id = 9999 THEN coalesce(i.club_id, 9999)
             WHEN t.tran_type_id = 5 THEN
                 CASE WHEN t.reason_id = 108 OR ot.club_id = 13 THEN m.club_id
                      WHEN o.original_tran_id IS NULL THEN t.club_id
                      ELSE ot.club_id END
             ELSE t.club_id END AS posting_club_id
    FROM tran t
    JOIN tran_item i ON i.tran_id = t.tran_id
    LEFT JOIN membership m ON m.membership_id = t.membership_id
    LEFT JOIN orig o ON o.tran_id = t.tran_id
    LEFT JOIN tran ot ON ot.tran_id = o.original_tran_id
    WHERE t.tran_type_id IN (1, 3, 4, 5) AND t.tran_voided_id IS NULL
),
valid AS (
    SELECT *, row_number() OVER (PARTITION BY gl_group_id ORDER BY hierarchy_id DESC) AS place
    FROM reporting_hierarchy WHERE effective_date <= DATE '2026-06-30' AND expiration_date > DATE '2026-06-30'
)
SELECT posting_club_id, v.division, v.subdivision, v.department, v.product_group,
    (SELECT CASE WHEN count(DISTINCT region_type) = 1 THEN min(region_type) ELSE 'Region' END FROM valid) AS report_region_type,
    sum(i.amount)::DECIMAL(19,4) AS sales,
    coalesce(sum(i.amount) FILTER (WHERE tran_type_id = 5), 0)::DECIMAL(19,4) AS refunds
FROM items i JOIN product p ON p.product_id = i.product_id
JOIN valid v ON v.gl_group_id = p.gl_group_id AND v.place = 1 AND trim(v.product_group) <> ''
WHERE tran_type_id IN (3, 5) AND post_ts >= TIMESTAMP '2025-01-01' AND post_ts < TIMESTAMP '2026-07-01'
GROUP BY ALL
