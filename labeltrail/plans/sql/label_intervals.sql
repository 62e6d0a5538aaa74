-- uses: sequenced_events
WITH queues AS (
    SELECT scope, if(changes_value, previous_label, label) AS label,
           list({id: id, actor: actor, type: event_type, time: created_at} ORDER BY event_position) AS closers
    FROM sequenced_events
    WHERE (changes_value OR event_type = 'DELETE') AND scope_text IS NOT NULL
    GROUP BY ALL
), opened AS (
    SELECT *, closers[row_number() OVER (PARTITION BY scope, label ORDER BY event_position)] AS closer
    FROM sequenced_events LEFT JOIN queues USING (scope, label)
    WHERE changes_value OR event_type = 'INSERT'
)
SELECT md5(scope_text || '|' || label || '|' || id) AS label_uid, owner_entity_id AS label_owner_profile_id,
       entity_id, entity_type, team, label,
       string_split(label, '.')[1] AS typology_group_raw, string_split(label || '.', '.')[2] AS typology,
       actor AS label_value_started_by, closer.actor AS label_value_ended_by,
       label_created_at, created_at AS label_value_active_from,
       strftime(coalesce(closer.time, TIMESTAMP '9999-01-01'), '%Y-%m-%d %H:%M:%S.%f') AS label_value_active_to,
       event_type AS label_start_event_type, closer.type AS label_end_event_type,
       id AS label_start_event_id, closer.id AS label_end_event_id
FROM opened
