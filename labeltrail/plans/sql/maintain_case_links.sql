-- uses: investigation_base
WITH first_links AS MATERIALIZED (
    WITH cutoff AS (SELECT TIMESTAMP '2026-09-01')
    FROM (
        -- include: links_after_load
    )
), second_links AS MATERIALIZED (
    WITH cutoff AS (SELECT TIMESTAMP '2026-10-01')
    FROM (
        -- include: links_after_load
    )
), earlier AS (SELECT 2 AS load_number, * FROM first_links UNION ALL SELECT 3, * FROM second_links),
later AS (SELECT 2 AS load_number, * FROM second_links UNION ALL SELECT 3, * FROM investigation_base)
SELECT load_number, money_movement_id, case_id_inv,
       count(*) FILTER (NOT is_later) AS rows_before, count(*) FILTER (is_later) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'ADDED' WHEN rows_after = 0 THEN 'WITHDRAWN' ELSE 'RESTATED' END AS link_change
FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM later)
SEMI JOIN ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
    USING (load_number, money_movement_id, case_id_inv)
GROUP BY load_number, money_movement_id, case_id_inv
