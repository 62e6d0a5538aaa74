-- uses: classified_events, stream_history_status
SELECT owner_entity_id, entity_id, entity_type, count(*) AS row_count, e.reconstruction_status,
       event_count, once_each.reconstruction_status AS status_without_copies
FROM classified_events e JOIN stream_history_status once_each USING (owner_entity_id, entity_id, entity_type)
GROUP BY ALL
HAVING count(*) > count(DISTINCT id)
