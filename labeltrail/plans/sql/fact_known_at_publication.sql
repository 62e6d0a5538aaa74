-- The fact from the events loaded, the payments completed and the cases resolved before it was published.
WITH earlier_log AS (FROM change_log WHERE _sdc_batched_at < '2026-08-01'),
supporting_links AS (
    WITH change_log AS (FROM earlier_log)
    FROM (
        -- include with its inputs: supporting_links
    )
    WHERE case_link_timestamp < '2026-08-01' AND action_completed_at_timestamp < '2026-08-01'
)
FROM (
    -- include: action_fact
)
