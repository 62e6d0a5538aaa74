WITH wide AS (
    SELECT 'change_log' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM change_log
    UNION ALL BY NAME
    SELECT 'action_steps' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM action_steps
    UNION ALL BY NAME
    SELECT 'direct_debits' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM direct_debits
    UNION ALL BY NAME
    SELECT 'movements' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM movements
    UNION ALL BY NAME
    SELECT 'case_subjects' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM case_subjects
    UNION ALL BY NAME
    SELECT 'case_base' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM case_base
    UNION ALL BY NAME
    SELECT 'current_labels' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM current_labels
    UNION ALL BY NAME
    SELECT 'case_bridge' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM case_bridge
    UNION ALL BY NAME
    SELECT 'incumbent_metric' AS name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM incumbent_metric
)
SELECT name AS table_name, column_name,
       counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (name)) INTO NAME column_name VALUE counts)
