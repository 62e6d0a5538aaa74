-- uses: strict_spans
SELECT label_lifecycle_key, label_value_interval_key, owner_entity_id, entity_id, entity_type, label,
       label_value_active_from, reconstruction_status
FROM strict_spans
WHERE since <= TIMESTAMP '2026-08-01' AND TIMESTAMP '2026-08-01' < until
