-- uses: label_intervals, entity_movement_links, eligible_rows
SELECT DISTINCT i.*, bridge_path, m.* EXCLUDE (aggregation_type) RENAME (profile_id AS transaction_profile_id),
       (label_created_at::DATE - action_completed_at_timestamp::DATE)::INT AS action_to_label_days,
       action_to_label_days <= 90 AS included_in_90d_sar_value
FROM label_intervals i
JOIN entity_movement_links USING (entity_type, entity_id)
JOIN eligible_rows m USING (money_movement_id)
WHERE typology_group_raw IS DISTINCT FROM 'FRAUD'
