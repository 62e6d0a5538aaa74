-- uses: investigation_base
SELECT date_trunc('month', external_report_date)::DATE AS report_month, count(*) AS report_count,
       median(since_payment) AS median_days_since_payment, median(since_label) AS median_days_since_label,
       quantile_cont(since_label, 0.9) AS p90_days_since_label
FROM (SELECT transaction_profile_id, case_id_inv, external_report_date,
             max(external_report_date - action_completed_at_timestamp::DATE) AS since_payment,
             max(external_report_date - label_created_at::DATE) AS since_label
      FROM investigation_base
      WHERE is_externally_reported AND external_report_date IS NOT NULL
      GROUP BY ALL)
GROUP BY report_month
