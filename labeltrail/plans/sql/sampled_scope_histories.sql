-- uses: transaction_events
SELECT * EXCLUDE (scope, scope_text)
FROM transaction_events
WHERE ('0x' || md5(scope_text)[:8])::BIGINT % 64 = 0
QUALIFY bool_or(date_trunc('month', created_at) = DATE '2026-09-01') OVER (PARTITION BY scope)
