-- uses: label_intervals, transaction_events
WITH loaded AS (
    SELECT DISTINCT id, max(_sdc_batched_at) OVER (PARTITION BY scope) AS last_loaded_at FROM transaction_events
)
SELECT label_intervals.*, 1 + (last_loaded_at >= '2026-09-01')::INT + (last_loaded_at >= '2026-10-01')::INT AS last_load
FROM label_intervals JOIN loaded ON id = label_start_event_id
