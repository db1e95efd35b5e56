-- Accounts whose balance on 2026-07-01 differs from their latest snapshot plus the ledger since.
WITH opening AS (
    SELECT membership_id, as_of_ts, dues_balance + product_balance AS opening FROM balance_snapshot
    WHERE as_of_ts <= TIMESTAMP '2026-07-01'
    QUALIFY row_number() OVER (PARTITION BY membership_id ORDER BY as_of_ts DESC, snapshot_id DESC) = 1
),
computed AS (
    SELECT m.membership_id, (m.dues_balance + m.product_balance)::DECIMAL(19,4) AS stored,
        (o.opening + coalesce((
            SELECT sum(t.amount) FROM tran t WHERE t.membership_id = m.membership_id AND t.tran_voided_id IS NULL
                AND t.post_ts >= o.as_of_ts AND t.post_ts < TIMESTAMP '2026-07-01'
        ), 0))::DECIMAL(19,4) AS computed
    FROM membership m JOIN opening o ON o.membership_id = m.membership_id
    WHERE m.membership_id NOT IN (
        SELECT membership_id FROM tran WHERE modified_utc_ts BETWEEN TIMESTAMP '2026-06-30 23:00' AND TIMESTAMP '2026-07-01'
            AND membership_id IS NOT NULL
    )
)
SELECT membership_id, stored, computed, (stored - computed)::DECIMAL(19,4) AS difference FROM computed WHERE stored <> computed
