SELECT b.id AS association_id, label_id, label, l.created_at AS label_created_at,
       dd_case_id, b.created_at AS associated_at
FROM current_labels l JOIN case_bridge b ON label_id = l.id AND b.created_at::DATE = l.created_at::DATE
WHERE team = 'AML' AND dd_case_id IS NOT NULL AND l._sdc_deleted_at IS NULL AND b._sdc_deleted_at IS NULL
