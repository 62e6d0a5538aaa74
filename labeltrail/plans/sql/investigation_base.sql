-- uses: labelled_movements, case_link_times
SELECT * EXCLUDE (profile_id),
       (dense_rank() OVER per_interval)::INT AS investigation_case_link_rank,
       dense_rank() OVER per_interval = 1 AS is_first_investigation_case_linked_to_label_id
FROM labelled_movements JOIN case_link_times ON profile_id = transaction_profile_id
WHERE label_value_active_from <= case_link_timestamp AND case_link_timestamp < label_value_active_to::TIMESTAMP
WINDOW per_interval AS (PARTITION BY label_uid ORDER BY case_link_timestamp, case_id_inv)
