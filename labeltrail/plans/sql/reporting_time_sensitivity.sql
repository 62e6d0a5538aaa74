-- uses: labelled_movements, case_link_times, action_fact
WITH bases(time_basis, place) AS (
    VALUES ('case_link_timestamp', 1), ('investigation_case_creation_date', 2),
           ('reporting_case_resolution_date', 3), ('external_report_date', 4)
), timed AS (
    SELECT profile_id, unnest([1, 2, 3, 4]) AS place,
           unnest([case_link_timestamp, investigation_case_creation_date, reporting_case_resolution_date,
                   external_report_date]) AS linked_at
    FROM case_link_times
    WHERE subject_alert_type_enhanced IS NOT NULL
), facts AS (
    SELECT place, money_movement_id AS id, max(action_amount_gbp) AS amount
    FROM labelled_movements JOIN timed ON profile_id = transaction_profile_id
    WHERE included_in_90d_sar_value
      AND label_value_active_from <= linked_at AND linked_at < label_value_active_to::TIMESTAMP
    GROUP BY ALL
)
SELECT time_basis, count(id) AS movement_count, sum(ifnull(amount, 0))::DECIMAL(28, 2) AS sar_value_gbp,
       count(id) - count(money_movement_id) AS gained_count,
       (SELECT count(*) FROM action_fact) - count(money_movement_id) AS lost_count
FROM bases LEFT JOIN facts USING (place) LEFT JOIN action_fact ON money_movement_id = id
GROUP BY time_basis
