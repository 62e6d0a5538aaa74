-- uses: sequenced_events
SELECT id, owner_entity_id, owner_entity_type, entity_id, entity_type, team, label, event_type, actor, actor_type,
       created_at, event_position, previous_label, lifecycle_number, active_label_count, label_created_at
FROM sequenced_events
