-- The fact as it was published, from the events loaded until then.
WITH earlier_log AS (FROM change_log WHERE _sdc_batched_at < '2026-08-01')
FROM (
    WITH change_log AS (FROM earlier_log)
    FROM (
        -- include with its inputs: action_fact
    )
)
