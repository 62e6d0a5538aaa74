WITH transaction_events AS (
    SELECT *, [owner_entity_id, entity_id, entity_type, team] AS scope, owner_entity_id || entity_id AS scope_text
    FROM change_log
    WHERE team IS NOT NULL AND owner_entity_type = 'PROFILE'
      AND entity_type IN ('TRANSFER', 'CARD_TRANSACTION', 'DIRECT_DEBIT_TRANSACTION')
), sequenced_events AS MATERIALIZED (
    -- include: sequenced_events
), spans AS MATERIALIZED (
    SELECT entity_type, entity_id, team, label_value_active_from AS since, label_value_active_to::TIMESTAMP AS until
    FROM (
        -- include: label_intervals
    )
    WHERE since IS NOT NULL
)
SELECT entity_type, entity_id, b.team AS other_team, min(greatest(a.since, b.since)) AS first_overlap_at,
       bool_or(a.until = TIMESTAMP '9999-01-01' AND b.until = a.until) AS still_overlapping
FROM spans a JOIN spans b USING (entity_type, entity_id)
WHERE a.team = 'AML' AND b.team <> 'AML' AND greatest(a.since, b.since) < least(a.until, b.until)
GROUP BY ALL
