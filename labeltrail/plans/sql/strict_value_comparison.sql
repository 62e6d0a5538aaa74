-- uses: action_fact, strict_action_fact
WITH movement_reconciliation AS (
    SELECT max(action_amount_gbp) FILTER (side = 'CURRENT_ONLY') AS current_value_gbp,
           max(action_amount_gbp) FILTER (side = 'PROPOSED_ONLY') AS proposed_value_gbp,
           if(count(*) = 2, 'BOTH', any_value(side)) AS comparison_bucket
    FROM (SELECT *, 'CURRENT_ONLY' AS side FROM action_fact UNION ALL SELECT *, 'PROPOSED_ONLY' FROM strict_action_fact)
    WHERE action_completed_at_timestamp::DATE BETWEEN '2025-01-01' AND '2026-05-02'
    GROUP BY money_movement_id
)
FROM (
    -- include: value_comparison
)
