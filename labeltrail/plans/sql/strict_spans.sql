-- Strict intervals with short, typed bounds.
-- uses: strict_intervals
SELECT *, label_value_active_from AS since, label_value_active_to::TIMESTAMP AS until,
       string_split(label, '.')[1] AS typology_group
FROM strict_intervals
