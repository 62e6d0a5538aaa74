-- uses: movement_reconciliation, eligible_movements, labelled_movements, investigation_base, action_fact
SELECT *, CASE WHEN comparison_bucket = 'BOTH' THEN 'AMOUNT_DIFFERS'
               WHEN comparison_bucket = 'PROPOSED_ONLY'
               THEN if(money_movement_id IN (SELECT money_movement_id::VARCHAR FROM incumbent_metric),
                       'FILTERED_BY_INCUMBENT', 'UNKNOWN_TO_INCUMBENT')
               WHEN money_movement_id NOT IN (SELECT money_movement_id FROM eligible_movements) THEN 'NOT_ELIGIBLE'
               WHEN money_movement_id NOT IN (SELECT money_movement_id FROM labelled_movements) THEN 'NO_LABEL'
               WHEN money_movement_id NOT IN (SELECT money_movement_id FROM investigation_base) THEN 'NO_CASE'
               WHEN money_movement_id NOT IN (SELECT money_movement_id FROM action_fact) THEN 'RULES_NOT_MET'
               ELSE 'OUTSIDE_PERIOD'
          END AS reason
FROM movement_reconciliation
WHERE money_movement_id IS NOT NULL
  AND (comparison_bucket <> 'BOTH' OR current_value_gbp IS DISTINCT FROM proposed_value_gbp)
