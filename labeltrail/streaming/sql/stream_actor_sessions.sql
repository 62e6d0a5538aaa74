-- uses: distinct_events
WITH paused AS (
    SELECT *,
           created_at > lag(created_at) OVER (PARTITION BY actor ORDER BY created_at) + INTERVAL 30 MINUTES
               AS after_pause
    FROM distinct_events
    WHERE actor_type = 'EMPLOYEE' AND actor IS NOT NULL AND created_at IS NOT NULL
)
SELECT actor, min(created_at) AS first_event_at, max(created_at) AS last_event_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'DELETE') AS delete_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY actor ORDER BY created_at) AS pauses FROM paused)
GROUP BY actor, pauses
