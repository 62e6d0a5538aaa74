-- uses: strict_intervals
WITH earlier_log AS (FROM change_log WHERE _sdc_batched_at < '2026-09-01'),
published AS (
    WITH change_log AS (FROM earlier_log)
    FROM (
        -- include with its inputs: strict_intervals
    )
)
SELECT label_lifecycle_key, label_value_interval_key,
       CASE WHEN p.team IS NULL THEN 'ADDED' WHEN n.team IS NULL THEN 'RETRACTED' ELSE 'CHANGED' END AS change_type,
       p.label_value_active_to AS old_active_to, n.label_value_active_to AS new_active_to,
       p.reconstruction_status AS old_status, n.reconstruction_status AS new_status
FROM published p FULL JOIN strict_intervals n USING (label_lifecycle_key, label_value_interval_key)
WHERE old_active_to IS DISTINCT FROM new_active_to OR old_status IS DISTINCT FROM new_status
