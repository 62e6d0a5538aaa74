-- uses: transaction_events, scope_history_status
WITH snapshot AS (
    SELECT c.*, count(e.id) AS logged, count(e.id) FILTER (e.created_at > c.created_at) AS logged_later
    FROM current_labels c
    LEFT JOIN transaction_events e USING (owner_entity_id, owner_entity_type, entity_id, entity_type, team)
    WHERE team = 'AML' AND owner_entity_type = 'PROFILE' AND owner_entity_id || entity_id IS NOT NULL
      AND entity_type IN ('TRANSFER', 'CARD_TRANSACTION', 'DIRECT_DEBIT_TRANSACTION') AND c.created_at IS NOT NULL
    GROUP BY ALL
), added AS MATERIALIZED (
    SELECT 1 AS step, 'INSERT' AS event_type, created_at AS event_at, * FROM snapshot WHERE logged = logged_later
    UNION ALL
    SELECT 2, 'UPDATE', greatest(created_at, updated_at), * FROM snapshot WHERE logged = 0 AND updated_at IS NOT NULL
    UNION ALL
    SELECT 3, 'DELETE', greatest(created_at, updated_at, _sdc_deleted_at), *
    FROM snapshot WHERE logged = 0 AND _sdc_deleted_at IS NOT NULL
), completed_log AS (
    FROM change_log
    UNION ALL BY NAME
    SELECT step AS id, owner_entity_id, owner_entity_type, entity_id, entity_type, team, event_type,
           event_at AS created_at
    FROM added
), completed AS (
    WITH change_log AS (FROM completed_log)
    FROM (
        -- include with its inputs: scope_history_status
    )
)
SELECT id AS label_id, event_type, event_at, owner_entity_id, owner_entity_type, entity_id, entity_type, team,
       if(step = 1 AND updated_at IS NOT NULL AND completed.update_count > 0, NULL, label) AS label,
       logged_status.reconstruction_status AS status_before, completed.reconstruction_status AS status_after
FROM added
JOIN completed USING (owner_entity_id, owner_entity_type, entity_id, entity_type, team)
LEFT JOIN scope_history_status logged_status USING (owner_entity_id, owner_entity_type, entity_id, entity_type, team)
