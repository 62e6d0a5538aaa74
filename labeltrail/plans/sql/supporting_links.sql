-- The links that make a payment count towards SAR value.
-- uses: investigation_base
FROM investigation_base WHERE included_in_90d_sar_value AND subject_alert_type_enhanced IS NOT NULL
