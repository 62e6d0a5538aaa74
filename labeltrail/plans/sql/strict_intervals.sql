-- uses: classified_events
WITH kept AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY scope, label, event_type ORDER BY event_position) AS nth
    FROM classified_events e
    WHERE NOT is_unresolved
      AND (event_type IN ('INSERT', 'DELETE') OR changes_value OR (event_type = 'UPDATE' AND event_position = 1))
      AND NOT (reconstruction_status = 'LEFT_CENSORED_UPDATE_START' AND deletes > (event_type = 'DELETE')::INT)
), ends AS (
    SELECT s.scope, s.event_position, min(n.created_at) AS ended_at
    FROM kept s JOIN kept n USING (scope)
    WHERE if(s.reconstruction_status = 'EXACT_PARALLEL_NO_UPDATE',
             n.event_type = 'DELETE' AND n.label = s.label AND n.nth = s.nth,
             n.lifecycle_number = s.lifecycle_number AND n.event_position > s.event_position)
    GROUP BY ALL
)
SELECT md5(scope_text || '|' || lifecycle_number) AS label_lifecycle_key,
       md5(scope_text || '|' || id) AS label_value_interval_key,
       owner_entity_id, owner_entity_type, entity_id, entity_type, team, lifecycle_number, label,
       actor AS interval_started_by, actor_type AS interval_start_actor_type, event_type AS interval_start_event_type,
       id AS interval_start_event_id, created_at AS label_value_active_from,
       strftime(coalesce(ended_at, TIMESTAMP '9999-01-01'), '%Y-%m-%d %H:%M:%S.%f') AS label_value_active_to,
       reconstruction_status
FROM kept LEFT JOIN ends USING (scope, event_position)
WHERE event_type <> 'DELETE'
