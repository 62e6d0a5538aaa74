-- uses: action_fact, fact_known_at_publication
SELECT date_trunc('month', action_completed_at_timestamp)::DATE AS completion_month, load_number,
       count(*) FILTER (version = load_number) AS movement_count,
       ifnull(sum(action_amount_gbp) FILTER (version = load_number), 0)::DECIMAL(28, 2) AS sar_value_gbp,
       (sar_value_gbp - lag(sar_value_gbp) OVER (PARTITION BY completion_month ORDER BY load_number))::DECIMAL(28, 2)
           AS restated_by_gbp
FROM (SELECT *, unnest([1, 2]) AS load_number
      FROM (SELECT *, 1 AS version FROM fact_known_at_publication UNION ALL SELECT *, 2 FROM action_fact))
GROUP BY completion_month, load_number
