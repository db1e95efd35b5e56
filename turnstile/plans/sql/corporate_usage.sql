-- Per company programme: active members, visits, dues, junior dues and tax in [2025-01-01, 2026-07-01).
WITH acc AS (SELECT membership_id, company_id FROM membership WHERE company_id IS NOT NULL),
mem AS (SELECT mb.member_id, mb.active, a.company_id FROM member mb JOIN acc a ON a.membership_id = mb.membership_id),
heads AS (SELECT company_id, count(DISTINCT member_id) AS members FROM mem WHERE active GROUP BY ALL),
vis AS (
    SELECT m.company_id, count(DISTINCT c.checkin_id) AS visits FROM checkin c JOIN mem m ON m.member_id = c.member_id
    WHERE c.checkin_ts >= TIMESTAMP '2025-01-01' AND c.checkin_ts < TIMESTAMP '2026-07-01' GROUP BY ALL
),
billed AS (
    SELECT a.company_id, coalesce(sum(i.amount) FILTER (WHERE t.reason_id IN (28, 254)), 0) AS dues,
        coalesce(sum(i.amount) FILTER (WHERE t.reason_id = 125), 0) AS junior_dues, sum(i.tax) AS tax
    FROM tran t JOIN acc a ON a.membership_id = t.membership_id JOIN tran_item i ON i.tran_id = t.tran_id
    WHERE t.tran_type_id = 1 AND t.tran_voided_id IS NULL AND t.reason_id IN (28, 254, 125)
        AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
    GROUP BY ALL
)
SELECT c.company_id, coalesce(h.members, 0) AS members, coalesce(v.visits, 0) AS visits,
    coalesce(b.dues, 0)::DECIMAL(19,4) AS dues, coalesce(b.junior_dues, 0)::DECIMAL(19,4) AS junior_dues,
    coalesce(b.tax, 0)::DECIMAL(19,4) AS tax
FROM (SELECT DISTINCT company_id FROM acc) c LEFT JOIN heads h USING (company_id) LEFT JOIN vis v USING (company_id)
LEFT JOIN billed b USING (company_id)
