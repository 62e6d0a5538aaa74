-- uses: eligible_movements, counted_payments
WITH everything AS (
    SELECT date_trunc('month', action_completed_at_timestamp)::DATE AS completion_month,
           count(*) AS n, sum(action_amount_gbp) AS value
    FROM eligible_movements
    WHERE action_completed_at_timestamp IS NOT NULL
    GROUP BY ALL
), sar AS (SELECT completion_month, count(*) AS n, sum(amount) AS value FROM counted_payments GROUP BY ALL)
SELECT completion_month, ifnull(everything.n, 0) AS movement_count,
       ifnull(everything.value, 0)::DECIMAL(28, 2) AS total_value_gbp,
       ifnull(sar.n, 0) AS sar_movement_count, ifnull(sar.value, 0)::DECIMAL(28, 2) AS sar_value_gbp,
       sar_value_gbp::DOUBLE / nullif(total_value_gbp, 0)::DOUBLE AS sar_value_rate,
       last_day(completion_month) < DATE '2026-05-03' AS is_mature
FROM everything FULL JOIN sar USING (completion_month)
