-- uses: strict_intervals, lifecycle_label_ids, lifecycle_case_attribution, classified_events
SELECT label_lifecycle_key, label_value_interval_key, ids.label_id,
       i.* EXCLUDE (label_lifecycle_key, label_value_interval_key, lifecycle_number, reconstruction_status),
       ids.label_id IS NOT NULL AND label_value_active_to::TIMESTAMP = TIMESTAMP '9999-01-01' AS is_currently_active,
       reconstruction_status, cases.* EXCLUDE (label_lifecycle_key)
FROM strict_intervals i
JOIN lifecycle_label_ids ids USING (label_lifecycle_key)
JOIN lifecycle_label_ids once_per_id USING (label_lifecycle_key)
JOIN lifecycle_case_attribution cases USING (label_lifecycle_key)
UNION ALL BY NAME
SELECT md5(scope_text || '|UNRESOLVED') AS label_lifecycle_key,
       owner_entity_id, owner_entity_type, entity_id, entity_type, team, reconstruction_status,
       false AS is_currently_active, 'LABEL_HISTORY_UNRESOLVED' AS case_attribution_status
FROM classified_events
WHERE is_unresolved AND event_position = 1
