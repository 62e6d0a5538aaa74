SELECT DISTINCT ON (profile_id, case_id_inv)
       s.*, ifnull(case_resolution_timestamp, reporting_case_resolution_date) AS case_link_timestamp
FROM case_subjects s LEFT JOIN case_base USING (case_id_inv)
WHERE profile_id IS NOT NULL AND case_id_inv IS NOT NULL
ORDER BY NOT is_primary_alerted_profile, subject_alert_type_enhanced, investigation_case_creation_date,
         case_link_timestamp, case_id_reporting, is_externally_reported, subject_alert_type_grouped,
         reporting_case_resolution_date, external_report_date
