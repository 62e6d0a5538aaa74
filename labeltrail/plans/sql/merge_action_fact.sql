-- uses: action_fact, published_fact
SELECT merged.*, CASE WHEN published.money_movement_id IS NULL THEN 'INSERTED'
                      WHEN published IS DISTINCT FROM merged THEN 'UPDATED'
                      ELSE 'UNCHANGED' END AS merge_action
FROM action_fact merged LEFT JOIN published_fact published ON published.money_movement_id = merged.money_movement_id
UNION ALL
SELECT *, 'DELETED' FROM published_fact ANTI JOIN action_fact USING (money_movement_id)
