-- One row per profile and case.
SELECT profile_id, case_id_inv, bool_or(is_externally_reported IS TRUE) AS is_reported
FROM case_subjects
WHERE profile_id IS NOT NULL AND case_id_inv IS NOT NULL
GROUP BY ALL
