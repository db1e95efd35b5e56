-- Refund amounts owed between the paying club and the charged club.
WITH links AS (
    SELECT tran_id, unnest(refunded_tran_ids) AS oid FROM tran WHERE tran_type_id = 5 AND tran_voided_id IS NULL
),
orig AS (
    SELECT l.tran_id, min(o.tran_id) AS original_tran_id FROM links l JOIN tran o ON o.tran_id = l.oid GROUP BY l.tran_id
),
attributed AS (
    SELECT r.club_id AS refund_club_id, r.amount,
        CASE WHEN r.reason_id = 108 OR ot.club_id = 13 OR r.club_id = 13 THEN m.club_id
             WHEN o.original_tran_id IS NOT NULL THEN ot.club_id
             ELSE r.club_id END AS charged_club_id
    FROM tran r
    LEFT JOIN orig o ON o.tran_id = r.tran_id
    LEFT JOIN tran ot ON ot.tran_id = o.original_tran_id
    LEFT JOIN membership m ON m.membership_id = r.membership_id
    WHERE r.tran_type_id = 5 AND r.tran_voided_id IS NULL
)
SELECT refund_club_id, charged_club_id, count(*) AS refunds, (-sum(amount))::DECIMAL(19,4) AS amount_owed
FROM attributed WHERE refund_club_id <> charged_club_id
GROUP BY refund_club_id, charged_club_id
