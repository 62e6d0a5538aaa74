-- uses: strict_spans, entity_movement_links, eligible_rows, case_link_times
SELECT label_lifecycle_key, label_value_interval_key, label, reconstruction_status, bridge_path, money_movement_id,
       profile_id AS transaction_profile_id, action_completed_at_timestamp, action_amount_gbp,
       (born_at::DATE - action_completed_at_timestamp::DATE)::INT AS action_to_label_days,
       action_to_label_days <= 90 AS included_in_90d_sar_value,
       case_id_inv, is_externally_reported, subject_alert_type_enhanced, case_link_timestamp
FROM (SELECT *, min(since) FILTER (lifecycle_number > 0) OVER (PARTITION BY label_lifecycle_key) AS born_at
      FROM strict_spans)
JOIN entity_movement_links USING (entity_type, entity_id)
JOIN (SELECT DISTINCT * EXCLUDE (aggregation_type) FROM eligible_rows) USING (money_movement_id)
JOIN case_link_times USING (profile_id)
WHERE typology_group IS DISTINCT FROM 'FRAUD' AND (since <= case_link_timestamp AND case_link_timestamp < until) IS TRUE
