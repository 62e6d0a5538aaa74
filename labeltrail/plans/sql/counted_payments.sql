-- The fact with its completion month, and its amount with null as 0.
-- uses: action_fact
SELECT *, date_trunc('month', action_completed_at_timestamp)::DATE AS completion_month,
       ifnull(action_amount_gbp, 0) AS amount
FROM action_fact
