-- uses: strict_spans, lifecycle_label_ids, lifecycle_case_attribution, entity_movement_links, eligible_rows
WITH payments AS (
    SELECT candidate_origin_case_id AS dd_case_id, money_movement_id, min(lifecycle_created_at) AS labelled_at,
           ifnull(max(action_amount_gbp), 0) AS amount,
           min(lifecycle_created_at::DATE - action_completed_at_timestamp::DATE) AS days
    FROM lifecycle_case_attribution
    JOIN lifecycle_label_ids USING (label_lifecycle_key)
    JOIN strict_spans USING (label_lifecycle_key)
    JOIN entity_movement_links USING (entity_type, entity_id)
    JOIN eligible_rows USING (money_movement_id)
    WHERE candidate_origin_case_id IS NOT NULL AND typology_group IS DISTINCT FROM 'FRAUD'
    GROUP BY ALL
)
SELECT dd_case_id, min(labelled_at) AS first_labelled_at, count(*) AS movement_count,
       sum(amount)::DECIMAL(28, 2) AS value_gbp,
       sum(if(days <= 90, amount, 0))::DECIMAL(28, 2) AS value_within_90_days_gbp
FROM payments
GROUP BY dd_case_id
