-- uses: classified_events, sampled_scope_histories
SELECT reconstruction_status,
       count(DISTINCT scope) FILTER (id IN (SELECT id FROM sampled_scope_histories)) AS sampled_count,
       64 * sampled_count AS estimated_count, sqrt(64 * 63 * sampled_count) AS standard_error,
       count(DISTINCT scope) AS actual_count,
       abs(estimated_count - actual_count) <= 2 * standard_error AS within_two_errors
FROM classified_events
WHERE date_trunc('month', created_at) = DATE '2026-09-01'
GROUP BY reconstruction_status
