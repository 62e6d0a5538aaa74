-- uses: distinct_events
SELECT created_at::DATE AS event_date, team, count(*) AS event_count,
       count(*) FILTER (event_type = 'INSERT') AS insert_count,
       count(*) FILTER (event_type = 'UPDATE') AS update_count,
       count(*) FILTER (event_type = 'DELETE') AS delete_count
FROM distinct_events
WHERE created_at IS NOT NULL
GROUP BY ALL
