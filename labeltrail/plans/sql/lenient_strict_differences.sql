-- uses: label_intervals, strict_intervals, classified_events
SELECT id AS start_event_id,
       CASE WHEN strict_active_to IS NULL THEN 'LENIENT_ONLY'
            WHEN lenient_active_to IS NULL THEN 'STRICT_ONLY'
            ELSE 'END_DIFFERS' END AS difference,
       lenient_active_to, strict_active_to, reconstruction_status
FROM (SELECT label_start_event_id, max(label_value_active_to) FROM label_intervals GROUP BY ALL)
    l(id, lenient_active_to)
FULL JOIN (SELECT interval_start_event_id, max(label_value_active_to) FROM strict_intervals GROUP BY ALL)
    s(id, strict_active_to) USING (id)
LEFT JOIN (SELECT DISTINCT id, reconstruction_status FROM classified_events) USING (id)
WHERE lenient_active_to IS DISTINCT FROM strict_active_to
