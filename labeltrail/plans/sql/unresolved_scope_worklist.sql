-- uses: classified_events
WITH faults AS (
    SELECT *, count(*) OVER (PARTITION BY scope) AS event_count,
           CASE WHEN created_at IS NULL THEN 'UNDATED_EVENT'
                WHEN event_position = 1 AND event_type <> 'INSERT' THEN 'NO_OPENING_INSERT'
                WHEN active_label_count < 0 THEN 'SURPLUS_DELETE'
                WHEN event_type = 'UPDATE' AND active_label_count = 0 THEN 'UPDATE_WITHOUT_LABEL'
                WHEN bool_or(event_type = 'UPDATE') OVER so_far AND max(active_label_count) OVER so_far > 1
                THEN 'PARALLEL_AND_UPDATE'
           END AS fault
    FROM classified_events
    WHERE is_unresolved
    WINDOW so_far AS (PARTITION BY scope ORDER BY event_position)
)
SELECT DISTINCT ON (scope) owner_entity_id, entity_id, entity_type, reconstruction_status, event_count,
       fault, id AS fault_event_id, event_position AS fault_position
FROM faults
WHERE fault IS NOT NULL
ORDER BY event_position
