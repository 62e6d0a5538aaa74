-- uses: case_link_times, supporting_links, counted_payments
WITH subjects AS (
    SELECT case_id_inv, count(*) AS subject_count, bool_or(is_externally_reported IS TRUE) AS any_reported
    FROM case_link_times
    GROUP BY ALL
), claims AS (
    SELECT case_id_inv, amount, count(*) OVER (PARTITION BY money_movement_id) AS cases
    FROM (SELECT DISTINCT case_id_inv, money_movement_id FROM supporting_links)
    JOIN counted_payments USING (money_movement_id)
)
SELECT subjects.*, count(amount) AS movement_count, sum(ifnull(amount, 0))::DECIMAL(28, 2) AS value_gbp,
       sum(if(cases = 1, amount, 0))::DECIMAL(28, 2) AS exclusive_value_gbp
FROM subjects LEFT JOIN claims USING (case_id_inv)
GROUP BY ALL
