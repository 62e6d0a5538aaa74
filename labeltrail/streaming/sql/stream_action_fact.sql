-- uses: distinct_events
WITH change_log AS (FROM distinct_events)
FROM (
    -- include with its inputs: action_fact
)
