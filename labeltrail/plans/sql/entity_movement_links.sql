-- uses: transaction_events
WITH entities AS (
    SELECT DISTINCT entity_type, entity_id,
           TRY_CAST(regexp_extract(entity_id, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
                    AS DECIMAL(38, 0))::VARCHAR AS rounded
    FROM transaction_events
), ways AS (
    SELECT action_id, unnest([
        {kind: 'TRANSFER', id: request_id, open: true, path: 'TRANSFER_REQUEST_ID_TO_REPORT_ACTION_STEP'},
        {kind: 'CARD_TRANSACTION', id: plastic_transaction_id,
         open: not_duplicate = 1 AND balance_step_type IN ('WITHDRAWAL', 'DEPOSIT'),
         path: 'CARD_PLASTIC_TRANSACTION_ID_TO_REPORT_ACTION_STEP'},
        {kind: 'DIRECT_DEBIT_TRANSACTION', id: debit.id, open: not_duplicate = 1 AND balance_step_type = 'WITHDRAWAL',
         path: 'DIRECT_DEBIT_TO_BALANCE_TRANSACTION_TO_REPORT_ACTION_STEP'}]) AS way
    FROM action_steps LEFT JOIN direct_debits debit USING (balance_transaction_id)
)
SELECT DISTINCT entity_type, entity_id, action_id::VARCHAR AS money_movement_id, way.path AS bridge_path
FROM entities JOIN ways
  ON way.kind = entity_type AND way.id::VARCHAR = if(entity_type = 'DIRECT_DEBIT_TRANSACTION', entity_id, rounded)
WHERE way.open AND action_id IS NOT NULL
