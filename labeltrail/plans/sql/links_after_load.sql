-- The case links over the rows that had arrived before the time in the table cutoff.
WITH arrived_events AS (FROM change_log WHERE _sdc_batched_at < (FROM cutoff)),
     arrived_movements AS (FROM movements WHERE (action_completed_at_timestamp < (FROM cutoff)) IS NOT FALSE),
     arrived_subjects AS (FROM case_subjects WHERE (investigation_case_creation_date < (FROM cutoff)) IS NOT FALSE),
     arrived_cases AS (FROM case_base WHERE (case_resolution_timestamp < (FROM cutoff)) IS NOT FALSE)
FROM (
    WITH change_log AS (FROM arrived_events), movements AS (FROM arrived_movements),
         case_subjects AS (FROM arrived_subjects), case_base AS (FROM arrived_cases)
    FROM (
        -- include with its inputs: investigation_base
    )
)
