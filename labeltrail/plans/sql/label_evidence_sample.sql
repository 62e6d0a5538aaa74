-- uses: label_evidence, sampled_scope_histories
SELECT * FROM label_evidence SEMI JOIN sampled_scope_histories USING (owner_entity_id, entity_id, entity_type)
