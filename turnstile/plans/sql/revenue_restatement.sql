-- May 2026's revenue per club as known on 2026-06-01 (UTC) and as it stands.
WITH links AS (
    SELECT tran_id, unnest(refunded_tran_ids) AS oid FROM tran WHERE tran_type_id = 5
),
orig AS (
    SELECT l.tran_id, min(o.tran_id) AS original_tran_id FROM links l JOIN tran o ON o.tran_id = l.oid GROUP BY l.tran_id
),
items AS (
    SELECT i.item_id, t.tran_id, t.membership_id, t.member_id, i.product_id, t.tran_type_id, t.reason_id, t.post_ts,
        t.employee_id, t.post_utc_ts, t.modified_utc_ts, t.tran_voided_id, t.drawer_activity_id, t.club_id AS tran_club_id, i.quantity, i.amount, i.tax, i.discount,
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
    WHERE t.tran_type_id IN (1, 3, 4, 5)
),
versions AS (
    SELECT posting_club_id, amount, tran_voided_id IS NULL AS restated,
        post_utc_ts < TIMESTAMP '2026-06-01' AND (tran_voided_id IS NULL OR modified_utc_ts >= TIMESTAMP '2026-06-01') AS published
    FROM items WHERE post_ts >= TIMESTAMP '2026-05-01' AND post_ts < TIMESTAMP '2026-06-01'
)
SELECT posting_club_id, coalesce(sum(amount) FILTER (WHERE published), 0)::DECIMAL(19,4) AS published,
    coalesce(sum(amount) FILTER (WHERE restated), 0)::DECIMAL(19,4) AS restated,
    (coalesce(sum(amount) FILTER (WHERE restated), 0) - coalesce(sum(amount) FILTER (WHERE published), 0))::DECIMAL(19,4) AS difference,
    count(*) FILTER (WHERE published AND NOT restated) AS voided_items,
    count(*) FILTER (WHERE restated AND NOT published) AS late_items
FROM versions WHERE published OR restated GROUP BY posting_club_id
