-- uses: counted_payments, supporting_links
WITH cells AS (
    SELECT completion_month, greatest(date_diff('month', completion_month, recognised_at::DATE), 0)::INT AS age_months,
           count(*) AS movement_count, sum(amount)::DECIMAL(28, 2) AS value_gbp
    FROM counted_payments
    JOIN (SELECT money_movement_id, min(case_link_timestamp) AS recognised_at FROM supporting_links GROUP BY ALL)
        USING (money_movement_id)
    GROUP BY ALL
)
SELECT *, (sum(value_gbp) OVER (whole_month ORDER BY age_months))::DECIMAL(28, 2) AS cumulative_value_gbp,
       cumulative_value_gbp::DOUBLE / nullif(sum(value_gbp) OVER whole_month, 0)::DOUBLE AS developed_share
FROM cells
WINDOW whole_month AS (PARTITION BY completion_month)
