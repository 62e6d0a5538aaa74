-- uses: action_fact
WITH older AS (
    SELECT money_movement_id::VARCHAR AS id, max(action_amount_gbp) AS amount
    FROM incumbent_metric
    WHERE action_completed_at_timestamp::DATE BETWEEN '2025-01-01' AND '2026-05-02'
      AND included_in_90d_sar_vol_kri AND subject_alert_type_enhanced IS NOT NULL
    GROUP BY ALL
), newer AS (
    SELECT money_movement_id AS id, action_amount_gbp AS amount
    FROM action_fact
    WHERE action_completed_at_timestamp::DATE BETWEEN '2025-01-01' AND '2026-05-02'
)
SELECT id AS money_movement_id, older.amount AS current_value_gbp, newer.amount AS proposed_value_gbp,
       if(older.id IS NULL, 'PROPOSED_ONLY', if(newer.id IS NULL, 'CURRENT_ONLY', 'BOTH')) AS comparison_bucket
FROM older FULL JOIN newer USING (id)
