-- uses: eligible_rows
SELECT money_movement_id, max(COLUMNS(* EXCLUDE (money_movement_id))) FROM eligible_rows GROUP BY money_movement_id
