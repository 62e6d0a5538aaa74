-- uses: label_evidence
SELECT violation, offending_key, owner_entity_id, entity_id, entity_type,
       count(*) AS row_count, count(DISTINCT label_id) AS label_id_count
FROM (SELECT *, 'DUPLICATE_INTERVAL_KEY' AS violation, label_value_interval_key AS offending_key FROM label_evidence
      UNION ALL
      SELECT *, 'MULTIPLE_ACTIVE_INTERVALS', label_lifecycle_key FROM label_evidence WHERE is_currently_active)
WHERE offending_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
