-- uses: labelled_movements, eligible_movements
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(created_at)), max(created_at), INTERVAL 1 MONTH))::DATE
               AS report_month
    FROM change_log
), standing AS (
    SELECT DISTINCT report_month, money_movement_id
    FROM months LEFT JOIN labelled_movements
      ON label_value_active_from <= report_month + INTERVAL 1 MONTH
     AND report_month + INTERVAL 1 MONTH < label_value_active_to::TIMESTAMP
)
SELECT report_month, count(money_movement_id) AS movement_count,
       sum(ifnull(action_amount_gbp, 0))::DECIMAL(28, 2) AS value_gbp
FROM standing LEFT JOIN eligible_movements USING (money_movement_id)
GROUP BY ALL
