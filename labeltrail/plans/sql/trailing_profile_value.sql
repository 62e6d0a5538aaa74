-- uses: counted_payments
SELECT money_movement_id, transaction_profile_id, action_completed_at_timestamp,
       count(*) OVER span AS trailing_count, (sum(amount) OVER span)::DECIMAL(28, 2) AS trailing_value_gbp
FROM counted_payments
WINDOW span AS (PARTITION BY transaction_profile_id ORDER BY action_completed_at_timestamp
                RANGE INTERVAL 90 DAYS PRECEDING)
