-- uses: investigation_base
SELECT max_days, count(money_movement_id) AS movement_count, sum(ifnull(amount, 0))::DECIMAL(28, 2) AS sar_value_gbp
FROM (SELECT max_days, money_movement_id, max(action_amount_gbp) AS amount
      FROM unnest([30, 60, 90, 120, 180, 365]) limits(max_days)
      LEFT JOIN (FROM investigation_base WHERE subject_alert_type_enhanced IS NOT NULL)
        ON action_to_label_days <= max_days
      GROUP BY ALL)
GROUP BY ALL
