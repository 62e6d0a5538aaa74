-- The rows of movements that record a genuine customer payment.
SELECT * EXCLUDE (is_duplicate_money_movement, is_successful_money_movement)
         REPLACE (money_movement_id::VARCHAR AS money_movement_id)
FROM movements
WHERE is_successful_money_movement AND NOT is_duplicate_money_movement
  AND aggregation_type IN ('same_ccy', 'cross_ccy') AND money_movement_id IS NOT NULL
