-- uses: strict_spans
WITH lifecycles AS MATERIALIZED (
    SELECT typology_group, last_until <> TIMESTAMP '9999-01-01' AS removed,
           (if(removed, last_until, (SELECT max(created_at) FROM change_log))::DATE - since::DATE)::INT AS duration_days
    FROM (SELECT *, max(until) OVER (PARTITION BY label_lifecycle_key) AS last_until FROM strict_spans)
    WHERE interval_start_event_type = 'INSERT'
), removals AS (
    SELECT typology_group, duration_days, count(*) AS removed_count,
           (SELECT count(*) FROM lifecycles o
            WHERE o.typology_group IS NOT DISTINCT FROM l.typology_group
              AND o.duration_days >= l.duration_days) AS at_risk_count
    FROM lifecycles l
    WHERE removed AND duration_days >= 0
    GROUP BY typology_group, duration_days
)
SELECT *,
       product(1 - removed_count / at_risk_count) OVER (PARTITION BY typology_group ORDER BY duration_days) AS survival
FROM removals
