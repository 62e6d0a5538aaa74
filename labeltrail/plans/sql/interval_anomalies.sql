-- uses: label_intervals
WITH shown AS (
    SELECT *, unnest([if(until < label_value_active_from, 'REVERSED', NULL),
                      if(until = label_value_active_from, 'EMPTY', NULL),
                      if(label_value_active_from IS NULL, 'UNDATED_START', NULL),
                      if(label_end_event_id IS NOT NULL AND until = TIMESTAMP '9999-01-01', 'UNDATED_END', NULL),
                      if(label_uid IS NULL, 'NEVER_CLOSES', NULL),
                      if(starts > 1, 'REPLAYED_START', NULL)]) AS anomaly
    FROM (SELECT *, label_value_active_to::TIMESTAMP AS until,
                 count(*) OVER (PARTITION BY label_start_event_id) AS starts
          FROM label_intervals)
)
SELECT label_start_event_id, anomaly, label_owner_profile_id, entity_id, entity_type, count(*) AS interval_count
FROM shown
WHERE anomaly IS NOT NULL
GROUP BY ALL
