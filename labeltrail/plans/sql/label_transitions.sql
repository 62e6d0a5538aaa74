-- uses: strict_spans
WITH steps AS (
    SELECT label AS from_label, lead(label) OVER lifecycle AS to_label,
           (lead(since) OVER lifecycle)::DATE - since::DATE AS days
    FROM strict_spans
    WINDOW lifecycle AS (PARTITION BY label_lifecycle_key ORDER BY since, interval_start_event_id)
)
SELECT from_label, to_label, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS share_of_from, median(days) AS median_days
FROM steps
WHERE days IS NOT NULL
GROUP BY from_label, to_label
