-- uses: distinct_events
WITH change_log AS (FROM distinct_events)
SELECT owner_entity_id, owner_entity_type, entity_id, entity_type, team, count(*) AS event_count, reconstruction_status
FROM (
    -- include with its inputs: classified_events
)
GROUP BY ALL
