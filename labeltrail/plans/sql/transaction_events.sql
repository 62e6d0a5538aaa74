-- The team's label events on customer transactions. scope_text is null if any part of the scope is.
SELECT *,
       [owner_entity_id, entity_id, entity_type, team] AS scope,
       owner_entity_id || '|' || owner_entity_type || '|' || entity_id || '|' || entity_type || '|' || team
           AS scope_text
FROM change_log
WHERE (team, owner_entity_type) = ('AML', 'PROFILE')
  AND entity_type IN ('TRANSFER', 'CARD_TRANSACTION', 'DIRECT_DEBIT_TRANSACTION')
