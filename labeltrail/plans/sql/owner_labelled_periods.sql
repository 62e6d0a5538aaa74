-- A period starts wherever no interval that began earlier is still running or just ending.
-- uses: strict_spans
WITH spans AS MATERIALIZED (FROM strict_spans WHERE since < until),
openings AS (
    SELECT DISTINCT owner_entity_id, since AS period_from
    FROM spans s
    WHERE NOT EXISTS (FROM spans o
                      WHERE o.owner_entity_id = s.owner_entity_id AND o.since < s.since AND s.since <= o.until)
)
SELECT spans.owner_entity_id, period_from, max(label_value_active_to) AS period_to, count(*) AS interval_count,
       count(DISTINCT (entity_type, entity_id)) AS transaction_count
FROM spans ASOF JOIN openings ON spans.owner_entity_id = openings.owner_entity_id AND since >= period_from
GROUP BY ALL
