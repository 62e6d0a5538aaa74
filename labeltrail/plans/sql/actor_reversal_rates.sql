-- uses: label_intervals
SELECT label_value_started_by AS actor, count(*) AS started_count, count(label_end_event_id) AS ended_count,
       count(*) FILTER (label_value_ended_by <> label_value_started_by
                        AND label_value_active_to::TIMESTAMP
                            BETWEEN label_value_active_from AND label_value_active_from + INTERVAL 168 HOURS)
           AS reversed_count,
       reversed_count / started_count AS reversal_rate
FROM (SELECT DISTINCT * FROM label_intervals)
WHERE label_value_started_by IS NOT NULL AND label_value_active_from IS NOT NULL
GROUP BY label_value_started_by
