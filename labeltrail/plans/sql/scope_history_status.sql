-- uses: sequenced_events
WITH lists AS (
    SELECT owner_entity_id, owner_entity_type, entity_id, entity_type, team,
           count(*) FILTER (event_type = 'INSERT') AS insert_count,
           count(*) FILTER (event_type = 'UPDATE') AS update_count,
           count(*) FILTER (event_type = 'DELETE') AS delete_count,
           count(*) - count(created_at) AS undated_count,
           count(*) FILTER (event_type = 'UPDATE' AND active_label_count <> 1) AS invalid_update_count,
           list(active_label_count ORDER BY event_position) AS counts,
           list(event_type ORDER BY event_position) AS types
    FROM sequenced_events
    WHERE scope_text IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (counts, types),
       list_min([0] || counts[:-2]) AS min_count_before, list_max(counts) AS max_count_after,
       list_max(counts) - list_min(counts) AS active_count_range, types[1] AS first_event_type,
       CASE WHEN first_event_type = 'UPDATE' AND insert_count + undated_count = 0 THEN 'LEFT_CENSORED_UPDATE_START'
            WHEN undated_count > 0 OR first_event_type <> 'INSERT' OR min_count_before < 0 THEN 'INCOMPLETE_HISTORY'
            WHEN max_count_after > 1 THEN if(update_count > 0, 'AMBIGUOUS_PARALLEL_UPDATE', 'EXACT_PARALLEL_NO_UPDATE')
            ELSE if(invalid_update_count > 0, 'INCOMPLETE_HISTORY', 'EXACT_SINGLE_ACTIVE_LABEL')
       END AS reconstruction_status
FROM lists
