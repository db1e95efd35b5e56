-- Transactions breaking a feed rule, one row per transaction and rule.
WITH totals AS (SELECT tran_id, sum(amount + tax) AS s, count(*) AS n FROM tran_item GROUP BY tran_id),
links AS (SELECT tran_id, unnest(refunded_tran_ids) AS oid FROM tran WHERE tran_type_id = 5)
SELECT DISTINCT tran_id, rule FROM (
    SELECT t.tran_id, 'amount_mismatch' AS rule FROM tran t LEFT JOIN totals x ON x.tran_id = t.tran_id
    WHERE t.tran_voided_id IS NULL AND t.tran_type_id = 3 AND t.amount IS DISTINCT FROM coalesce(x.s, 0)
    UNION ALL
    SELECT t.tran_id, 'no_items' FROM tran t LEFT JOIN totals x ON x.tran_id = t.tran_id WHERE t.tran_type_id IN (1, 3) AND x.n IS NULL
    UNION ALL
    SELECT i.tran_id, 'orphan_item' FROM tran_item i WHERE i.tran_id NOT IN (SELECT tran_id FROM tran)
    UNION ALL
    SELECT tran_id, 'missing_original' FROM tran WHERE tran_type_id = 5 AND (refunded_tran_ids IS NULL OR len(refunded_tran_ids) = 0)
    UNION ALL
    SELECT l.tran_id, 'missing_original' FROM links l WHERE l.oid NOT IN (SELECT tran_id FROM tran)
    UNION ALL
    SELECT tran_id, 'no_tender' FROM tran WHERE tran_type_id IN (2, 3, 5) AND payment_type_id IS NULL
    UNION ALL
    SELECT tran_id, 'unknown_drawer' FROM tran WHERE drawer_activity_id NOT IN (SELECT drawer_activity_id FROM drawer)
    UNION ALL
    SELECT tran_id, 'unknown_account' FROM tran WHERE membership_id NOT IN (SELECT membership_id FROM membership)
)
