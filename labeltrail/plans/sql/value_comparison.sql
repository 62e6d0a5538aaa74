-- Sums are taken in pence, so that the percentage is rounded in whole-number arithmetic.
-- uses: movement_reconciliation
WITH pence AS (
    SELECT ifnull(comparison_bucket, 'TOTAL') AS bucket, count(*) AS money_movement_count,
           sum((ifnull(current_value_gbp, 0)::DECIMAL(28, 2) * 100)::HUGEINT) AS older,
           sum((ifnull(proposed_value_gbp, 0)::DECIMAL(28, 2) * 100)::HUGEINT) AS newer
    FROM movement_reconciliation
    GROUP BY ROLLUP (comparison_bucket)
), rounded AS (
    SELECT *, sign(newer - older) * sign(older)
              * ((2000000 * abs(newer - older) + abs(older)) // (2 * abs(nullif(older, 0)))) AS millionths
    FROM pence
)
SELECT bucket AS comparison_bucket, money_movement_count,
       (older::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS current_value_gbp,
       (newer::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS proposed_value_gbp,
       (proposed_value_gbp - current_value_gbp)::DECIMAL(28, 2) AS value_change_gbp,
       (if(older = 0, 0, millionths)::DECIMAL(30, 0) * 0.0001)::DECIMAL(28, 4) AS value_change_pct
FROM rounded
ORDER BY bucket
