-- uses: strict_case_links
WITH supporting_links AS (
    FROM strict_case_links WHERE included_in_90d_sar_value AND subject_alert_type_enhanced IS NOT NULL
)
FROM (
    -- include: action_fact
)
