WITH relations(relation, row_count, filled, dangling) AS (
    SELECT 'action_steps.action_id', count(*), count(key),
           list(key) FILTER (NOT EXISTS (FROM movements WHERE money_movement_id = key))
    FROM (SELECT action_id AS key FROM action_steps)
    UNION ALL
    SELECT 'incumbent_metric.money_movement_id', count(*), count(key),
           list(key) FILTER (NOT EXISTS (FROM movements WHERE money_movement_id = key))
    FROM (SELECT money_movement_id AS key FROM incumbent_metric)
    UNION ALL
    SELECT 'direct_debits.balance_transaction_id', count(*), count(key),
           list(key) FILTER (NOT EXISTS (FROM action_steps WHERE balance_transaction_id = key))
    FROM (SELECT balance_transaction_id AS key FROM direct_debits)
    UNION ALL
    SELECT 'case_subjects.case_id_inv', count(*), count(key),
           list(key) FILTER (NOT EXISTS (FROM case_base WHERE case_id_inv = key))
    FROM (SELECT case_id_inv AS key FROM case_subjects)
    UNION ALL
    SELECT 'case_bridge.label_id', count(*), count(key),
           list(key) FILTER (NOT EXISTS (FROM current_labels WHERE id = key))
    FROM (SELECT label_id AS key FROM case_bridge)
)
SELECT relation, row_count, row_count - filled AS null_count,
       ifnull(list_count(dangling), 0) AS dangling_count, ifnull(len(list_distinct(dangling)), 0) AS dangling_key_count
FROM relations
