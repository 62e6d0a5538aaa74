-- uses: strict_spans, case_link_times
SELECT profile_id, case_id_inv, external_report_date, label_lifecycle_key, entity_id, entity_type, label,
       label_value_active_from
FROM case_link_times JOIN strict_spans ON owner_entity_id = profile_id::VARCHAR
WHERE is_externally_reported AND since <= external_report_date AND external_report_date < until
