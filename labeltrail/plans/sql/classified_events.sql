-- Sequenced events of whole scopes, with the status of their history.
-- uses: sequenced_events, scope_history_status
SELECT e.*, reconstruction_status,
       reconstruction_status IN ('INCOMPLETE_HISTORY', 'AMBIGUOUS_PARALLEL_UPDATE') AS is_unresolved
FROM sequenced_events e JOIN scope_history_status USING (owner_entity_id, entity_id, entity_type)
