-- All rows of the reporting hierarchy valid on 2026-05-31, with the names they hold.
WITH chosen AS (
    SELECT * FROM reporting_hierarchy WHERE effective_date <= DATE '2026-05-31' AND expiration_date > DATE '2026-05-31' AND product_group <> ''
)
SELECT hierarchy_id, gl_group_id, division, subdivision, department, product_group,
    min(hierarchy_id) OVER (PARTITION BY division, subdivision, department) AS department_key,
    (SELECT string_agg(DISTINCT division, ',' ORDER BY division) FROM chosen) AS division_list,
    (SELECT string_agg(DISTINCT subdivision, ',' ORDER BY subdivision) FROM chosen) AS subdivision_list,
    (SELECT string_agg(DISTINCT department, ',' ORDER BY department) FROM chosen) AS department_list,
    (SELECT string_agg(DISTINCT product_group, ',' ORDER BY product_group) FROM chosen) AS product_group_list
FROM chosen
