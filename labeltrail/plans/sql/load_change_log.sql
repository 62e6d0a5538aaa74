SELECT id, count(*) AS delivery_count,
       CASE WHEN owner_entity_id || owner_entity_type || entity_id || entity_type || team IS NULL THEN 'NULL_SCOPE'
            WHEN ifnull(event_type, '') NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'UNKNOWN_EVENT_TYPE'
            WHEN created_at IS NULL THEN 'UNDATED'
            ELSE 'ACCEPTED'
       END AS verdict,
       date_trunc('month', created_at)::DATE AS event_month
FROM change_log
GROUP BY ALL
