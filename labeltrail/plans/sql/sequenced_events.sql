-- Events with their running figures, each worked out from scratch over the events up to it.
-- uses: transaction_events
WITH placed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY scope ORDER BY created_at NULLS LAST, id) AS event_position
    FROM transaction_events
), so_far AS (
    SELECT e.scope, e.event_position,
           any_value(p.label) FILTER (p.event_position = e.event_position - 1) AS previous_label,
           count(*) FILTER (p.event_type = 'INSERT') AS lifecycle_number,
           count(*) FILTER (p.event_type = 'DELETE') AS deletes
    FROM placed e JOIN placed p ON p.scope = e.scope AND p.event_position <= e.event_position
    GROUP BY ALL
)
SELECT *,
       lifecycle_number - deletes AS active_label_count,
       min(created_at) OVER (PARTITION BY scope, lifecycle_number) AS label_created_at,
       event_type = 'UPDATE' AND label IS DISTINCT FROM previous_label AS changes_value
FROM placed JOIN so_far USING (scope, event_position)
