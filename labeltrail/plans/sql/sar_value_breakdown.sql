-- uses: counted_payments, eligible_movements
SELECT grouping(completion_month, product_type, target_currency)::INT AS rolled_up,
       completion_month, product_type, target_currency, count(*) AS movement_count,
       count(DISTINCT transaction_profile_id) AS profile_count, sum(amount)::DECIMAL(28, 2) AS sar_value_gbp
FROM counted_payments JOIN eligible_movements USING (money_movement_id)
GROUP BY CUBE (completion_month, product_type, target_currency)
HAVING count(*) > 0
