-- uses: transaction_events, entity_movement_links, eligible_movements
SELECT DISTINCT id AS event_id, money_movement_id, label, profile_id, action_amount_gbp,
       (created_at::DATE - action_completed_at_timestamp::DATE)::INT AS action_to_label_days,
       action_to_label_days <= 90 AS within_90_days
FROM transaction_events
JOIN entity_movement_links USING (entity_type, entity_id)
JOIN eligible_movements USING (money_movement_id)
WHERE event_type = 'INSERT' AND string_split(label, '.')[1] IS DISTINCT FROM 'FRAUD'
