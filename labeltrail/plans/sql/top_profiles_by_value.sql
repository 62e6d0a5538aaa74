-- uses: counted_payments
SELECT completion_month,
       (row_number() OVER (PARTITION BY completion_month ORDER BY sum(amount) DESC, transaction_profile_id))::INT
           AS profile_rank,
       transaction_profile_id, count(*) AS movement_count, sum(amount)::DECIMAL(28, 2) AS value_gbp,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY completion_month), 0)::DOUBLE AS share_of_month
FROM counted_payments
GROUP BY completion_month, transaction_profile_id
QUALIFY profile_rank <= 10
