-- uses: label_evidence_sample
WITH label_evidence AS (FROM label_evidence_sample)
FROM (
    -- include: validation_report
)
