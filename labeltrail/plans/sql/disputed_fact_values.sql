-- uses: action_fact, supporting_links
SELECT f.* EXCLUDE (supporting_label_case_row_count), min(l.transaction_profile_id) AS lowest_profile_id,
       min(l.action_completed_at_timestamp) AS earliest_completed_at, min(l.action_amount_gbp) AS lowest_amount_gbp,
       (max(l.action_amount_gbp) - min(l.action_amount_gbp))::DECIMAL(28, 2) AS value_in_doubt_gbp
FROM action_fact f JOIN supporting_links l USING (money_movement_id)
GROUP BY ALL
HAVING count(DISTINCT (l.transaction_profile_id, l.action_completed_at_timestamp)) > 1
    OR count(DISTINCT l.action_amount_gbp) > 1
