-- uses: supporting_links, counted_payments
WITH claims AS (
    SELECT *, count(*) OVER (PARTITION BY money_movement_id) AS typologies
    FROM (SELECT DISTINCT money_movement_id, typology_group_raw, typology FROM supporting_links)
)
SELECT typology_group_raw, typology, count(*) AS movement_count, sum(amount)::DECIMAL(28, 2) AS touched_value_gbp,
       fsum(amount::DOUBLE / typologies) AS allocated_value_gbp
FROM claims JOIN counted_payments USING (money_movement_id)
GROUP BY ALL
