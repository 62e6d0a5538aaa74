-- uses: strict_spans
WITH days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM change_log
)
SELECT midnight::DATE AS active_date, typology_group,
       count(*) AS active_count, count(DISTINCT owner_entity_id) AS owner_count
FROM days JOIN strict_spans ON since <= midnight AND midnight < until
GROUP BY ALL
