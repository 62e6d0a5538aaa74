-- uses: transaction_events
SELECT owner_entity_id, period_start, count(*) AS insert_count,
       min(created_at) AS first_event_at, max(created_at) AS last_event_at
FROM (SELECT DISTINCT id, owner_entity_id, created_at,
             time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
      FROM transaction_events
      WHERE event_type = 'INSERT' AND owner_entity_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY ALL
HAVING count(*) >= 5
