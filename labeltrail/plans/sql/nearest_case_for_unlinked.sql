-- uses: labelled_movements, investigation_base, case_link_times
WITH unlinked AS (
    SELECT money_movement_id, max(transaction_profile_id) AS transaction_profile_id,
           min(label_value_active_from) AS first_labelled_at
    FROM labelled_movements ANTI JOIN investigation_base USING (money_movement_id)
    GROUP BY ALL
), cases(profile_id, id, time) AS (SELECT profile_id, case_id_inv, case_link_timestamp FROM case_link_times)
SELECT unlinked.*,
       first(id ORDER BY time DESC, id) FILTER (time < first_labelled_at) AS previous_case_id,
       max(time) FILTER (time < first_labelled_at) AS previous_case_at,
       first(id ORDER BY time, id) FILTER (time >= first_labelled_at) AS next_case_id,
       min(time) FILTER (time >= first_labelled_at) AS next_case_at
FROM unlinked LEFT JOIN cases ON profile_id = transaction_profile_id
GROUP BY ALL
