-- uses: strict_spans
WITH origins AS (
    SELECT DISTINCT ON (label_lifecycle_key)
           label_lifecycle_key, since AS lifecycle_created_at, interval_start_event_type AS origin_event_type
    FROM strict_spans
    ORDER BY since, interval_start_event_id
), found AS (
    SELECT DISTINCT label_lifecycle_key, id AS label_id
    FROM strict_spans
    JOIN current_labels USING (owner_entity_id, owner_entity_type, entity_id, entity_type, team, label)
    WHERE until = TIMESTAMP '9999-01-01' AND _sdc_deleted_at IS NULL
)
SELECT label_lifecycle_key, label_id, lifecycle_created_at, origin_event_type
FROM origins LEFT JOIN found USING (label_lifecycle_key)
