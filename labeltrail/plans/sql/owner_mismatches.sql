-- uses: labelled_movements
SELECT label_owner_profile_id, transaction_profile_id, count(*) AS movement_count,
       sum(ifnull(amount, 0))::DECIMAL(28, 2) AS value_gbp, min(since) AS first_labelled_at
FROM (SELECT label_owner_profile_id, transaction_profile_id, money_movement_id,
             max(action_amount_gbp) AS amount, min(label_value_active_from) AS since
      FROM labelled_movements
      GROUP BY ALL)
WHERE label_owner_profile_id <> transaction_profile_id::VARCHAR
GROUP BY ALL
