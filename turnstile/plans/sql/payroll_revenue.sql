-- Sales and delivered-session revenue per employee, package department and half-month in [2025-01-01, 2026-07-01).
WITH sales AS (
    SELECT list_min(i.commission_employee_ids) AS employee_id, p.department_id,
        strftime(t.post_ts, '%Y%m') || CASE WHEN day(t.post_ts) <= 15 THEN '1' ELSE '2' END AS pay_period,
        i.amount AS sales, 0 AS service
    FROM tran t JOIN tran_item i ON i.tran_id = t.tran_id LEFT JOIN product p ON p.product_id = i.product_id
    WHERE t.tran_type_id IN (3, 5) AND t.tran_voided_id IS NULL AND len(i.commission_employee_ids) > 0
        AND t.post_ts >= TIMESTAMP '2025-01-01' AND t.post_ts < TIMESTAMP '2026-07-01'
),
service AS (
    SELECT s.employee_id, p.department_id,
        strftime(s.delivered_ts, '%Y%m') || CASE WHEN day(s.delivered_ts) <= 15 THEN '1' ELSE '2' END AS pay_period,
        0 AS sales, s.session_price AS service
    FROM package_session s LEFT JOIN tran_item i ON i.item_id = s.package_item_id LEFT JOIN product p ON p.product_id = i.product_id
    WHERE s.delivered_ts >= TIMESTAMP '2025-01-01' AND s.delivered_ts < TIMESTAMP '2026-07-01'
),
facts AS (
    SELECT employee_id, department_id, pay_period, sum(sales) AS sales, sum(service) AS service
    FROM (SELECT * FROM sales UNION ALL SELECT * FROM service) WHERE employee_id IS NOT NULL GROUP BY ALL
),
employees AS (SELECT DISTINCT employee_id FROM facts),
departments AS (SELECT DISTINCT department_id FROM product WHERE is_package),
periods AS (
    SELECT DISTINCT strftime(d, '%Y%m') || CASE WHEN day(d) <= 15 THEN '1' ELSE '2' END AS pay_period
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) r(d)
)
SELECT e.employee_id, d.department_id, pp.pay_period,
    coalesce(f.sales, 0)::DECIMAL(19,4) AS sales, coalesce(f.service, 0)::DECIMAL(19,4) AS service
FROM employees e CROSS JOIN departments d CROSS JOIN periods pp
LEFT JOIN facts f ON f.employee_id = e.employee_id AND f.department_id = d.department_id AND f.pay_period = pp.pay_period
