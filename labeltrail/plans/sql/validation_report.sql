-- uses: label_evidence
WITH marked AS MATERIALIZED (
    SELECT *, count(label_value_interval_key) OVER (PARTITION BY label_value_interval_key) AS key_rows,
           count(*) FILTER (is_currently_active) OVER (PARTITION BY label_lifecycle_key) AS active_rows
    FROM label_evidence
), checks(status) AS (
    VALUES ('TOTAL'), ('ROWS_WITH_LABEL_ID'), ('ROWS_WITH_CANDIDATE_ORIGIN_CASE'),
           ('DUPLICATE_NON_NULL_INTERVAL_KEYS'), ('LIFECYCLES_WITH_MULTIPLE_ACTIVE_INTERVALS')
), members(category, status, member) AS (
    SELECT unnest(['RECONSTRUCTION_STATUS', 'CASE_ATTRIBUTION_STATUS']),
           unnest([reconstruction_status, case_attribution_status]), label_lifecycle_key
    FROM marked
    UNION ALL
    SELECT 'QUALITY_CHECK', status, if(status LIKE 'DUPLICATE%', label_value_interval_key, label_lifecycle_key)
    FROM checks LEFT JOIN marked ON CASE status
        WHEN 'TOTAL' THEN true
        WHEN 'ROWS_WITH_LABEL_ID' THEN label_id IS NOT NULL
        WHEN 'ROWS_WITH_CANDIDATE_ORIGIN_CASE' THEN candidate_origin_case_id IS NOT NULL
        WHEN 'DUPLICATE_NON_NULL_INTERVAL_KEYS' THEN key_rows > 1
        ELSE is_currently_active AND active_rows > 1 END
), counted AS (
    SELECT category, status, count(member) AS row_count, count(DISTINCT member) AS lifecycle_count,
           (SELECT nullif(count(DISTINCT label_lifecycle_key), 0) FROM marked) AS whole
    FROM members
    GROUP BY category, status
)
SELECT * EXCLUDE (whole), ((20000 * lifecycle_count + whole) // (2 * whole) * 0.01)::DECIMAL(18, 2) AS pct_of_lifecycles
FROM counted
ORDER BY category, lifecycle_count DESC, status
