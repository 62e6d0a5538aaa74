-- uses: supporting_links
SELECT money_movement_id, max(COLUMNS(* EXCLUDE (money_movement_id))), count(*) AS supporting_label_case_row_count
FROM (SELECT money_movement_id, transaction_profile_id, action_completed_at_timestamp, action_amount_gbp
      FROM supporting_links)
GROUP BY money_movement_id
