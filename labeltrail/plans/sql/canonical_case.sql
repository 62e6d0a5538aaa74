-- uses: supporting_links
SELECT DISTINCT ON (money_movement_id)
       money_movement_id, transaction_profile_id, case_id_inv, case_id_reporting, is_externally_reported,
       case_link_timestamp, count(DISTINCT case_id_inv) OVER (PARTITION BY money_movement_id) AS candidate_case_count
FROM supporting_links
ORDER BY case_link_timestamp, case_id_inv, transaction_profile_id
