-- uses: strict_spans, classified_events
WITH claims AS (
    SELECT owner_entity_id, entity_id, entity_type, label, true AS from_log
    FROM strict_spans
    WHERE until = TIMESTAMP '9999-01-01'
    UNION ALL
    SELECT owner_entity_id, entity_id, entity_type, label, false
    FROM current_labels
    WHERE _sdc_deleted_at IS NULL AND owner_entity_id || entity_id IS NOT NULL
      AND (team, owner_entity_type) = ('AML', 'PROFILE')
      AND entity_type IN ('TRANSFER', 'CARD_TRANSACTION', 'DIRECT_DEBIT_TRANSACTION')
)
SELECT owner_entity_id, entity_id, entity_type, label,
       count(*) FILTER (from_log) AS open_interval_count, count(*) FILTER (NOT from_log) AS live_label_count,
       if(live_label_count = 0, 'LOG_ONLY', if(open_interval_count = 0, 'SNAPSHOT_ONLY', 'COUNT_DIFFERS')) AS drift
FROM claims ANTI JOIN (FROM classified_events WHERE is_unresolved) USING (owner_entity_id, entity_id, entity_type)
GROUP BY owner_entity_id, entity_id, entity_type, label
HAVING open_interval_count <> live_label_count
