-- uses: label_intervals, investigation_base, action_fact, label_evidence_sample, value_comparison
-- uses: sample_validation_report
FROM (VALUES (1, 'label_intervals', (SELECT count(*) FROM label_intervals)),
             (2, 'investigation_base', (SELECT count(*) FROM investigation_base)),
             (3, 'action_fact', (SELECT count(*) FROM action_fact)),
             (4, 'label_evidence_sample', (SELECT count(*) FROM label_evidence_sample)),
             (5, 'value_comparison', (SELECT count(*) FROM value_comparison)),
             (6, 'sample_validation_report', (SELECT count(*) FROM sample_validation_report))
) jobs(step, job, row_count)
