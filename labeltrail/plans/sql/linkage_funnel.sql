-- uses: label_intervals, entity_movement_links, labelled_movements, investigation_base, supporting_links
WITH outcomes AS (
    SELECT entity_type, concat(label_start_event_id, '-', label_end_event_id) AS pair,
           CASE WHEN typology_group_raw = 'FRAUD' THEN 'FRAUD_EXCLUDED'
                WHEN NOT EXISTS (FROM entity_movement_links r
                                 WHERE r.entity_type = i.entity_type AND r.entity_id = i.entity_id)
                THEN 'NO_ROUTE'
                WHEN pair NOT IN (SELECT concat(label_start_event_id, '-', label_end_event_id) FROM labelled_movements)
                THEN 'NO_ELIGIBLE_MOVEMENT'
                WHEN pair NOT IN (SELECT concat(label_start_event_id, '-', label_end_event_id) FROM investigation_base)
                THEN 'NO_CASE_IN_INTERVAL'
                WHEN pair NOT IN (SELECT concat(label_start_event_id, '-', label_end_event_id) FROM investigation_base
                                  WHERE included_in_90d_sar_value)
                THEN 'OUTSIDE_90_DAYS'
                WHEN pair NOT IN (SELECT concat(label_start_event_id, '-', label_end_event_id) FROM supporting_links)
                THEN 'NO_ALERT_TYPE'
                ELSE 'COUNTED'
           END AS outcome
    FROM (SELECT DISTINCT * FROM label_intervals) i
)
SELECT entity_type, outcome, count(*) AS interval_count,
       count(*) / sum(count(*)) OVER (PARTITION BY entity_type) AS interval_share
FROM outcomes
GROUP BY entity_type, outcome
