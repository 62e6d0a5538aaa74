-- uses: strict_case_links, strict_action_fact, lifecycle_case_attribution
SELECT dd_case_id, case_id_inv, count(DISTINCT label_lifecycle_key) AS lifecycle_count,
       count(DISTINCT label_lifecycle_key) FILTER (candidate_origin_case_id = dd_case_id) AS origin_lifecycle_count,
       count(DISTINCT money_movement_id) AS movement_count,
       ifnull(sum(amount) FILTER (mention = 1), 0)::DECIMAL(28, 2) AS shared_value_gbp,
       bool_or(is_externally_reported IS TRUE) AS is_externally_reported
FROM (SELECT *, row_number() OVER (PARTITION BY dd_case_id, case_id_inv, money_movement_id) AS mention
      FROM strict_case_links
      JOIN (SELECT *, unnest(retained_case_ids) AS dd_case_id FROM lifecycle_case_attribution) USING (label_lifecycle_key)
      JOIN (SELECT money_movement_id, action_amount_gbp AS amount FROM strict_action_fact) USING (money_movement_id)
      WHERE included_in_90d_sar_value AND subject_alert_type_enhanced IS NOT NULL)
GROUP BY dd_case_id, case_id_inv
