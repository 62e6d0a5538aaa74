-- uses: strict_spans
SELECT a.label AS label_a, b.label AS label_b, count(DISTINCT owner_entity_id) AS owner_count,
       count(DISTINCT (owner_entity_id, a.entity_type, a.entity_id))
           FILTER (a.entity_type = b.entity_type AND a.entity_id = b.entity_id) AS scope_count
FROM strict_spans a JOIN strict_spans b USING (owner_entity_id)
WHERE a.label < b.label AND greatest(a.since, b.since) < least(a.until, b.until)
GROUP BY ALL
