-- uses: transaction_events
SELECT label, event_count, first(label) OVER alike AS usual_label, first(event_count) OVER alike AS usual_event_count,
       regexp_matches(unspaced, '^fraud(\.|$)', 'i') AND NOT regexp_matches(label, '^FRAUD(\.|$)') AS escapes_fraud_rule
FROM (SELECT label, regexp_replace(label, '[\s\v\x{85}\p{Z}\p{Cf}]', '', 'g') AS unspaced, count(*) AS event_count
      FROM transaction_events WHERE label IS NOT NULL GROUP BY label)
WINDOW alike AS (PARTITION BY lower(nfc_normalize(unspaced)) ORDER BY event_count DESC, label)
QUALIFY label <> usual_label OR escapes_fraud_rule
