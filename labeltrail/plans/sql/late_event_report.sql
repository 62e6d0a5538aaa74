-- uses: transaction_events
WITH once AS MATERIALIZED (
    SELECT DISTINCT id, scope, created_at, _sdc_batched_at AS loaded_at, ifnull(created_at, 'infinity') AS sorts_at
    FROM transaction_events
)
SELECT loaded_at::DATE AS load_date, count(*) AS event_count, count(*) - count(created_at) AS undated_count,
       count(*) FILTER (loaded_at > created_at + INTERVAL 24 HOURS) AS late_count,
       count(*) FILTER (EXISTS (FROM once later WHERE later.scope = e.scope AND later.loaded_at < e.loaded_at
                                AND (later.sorts_at, later.id) > (e.sorts_at, e.id))) AS out_of_order_count,
       max(loaded_at::DATE - created_at::DATE)::INT AS max_lag_days
FROM once e
GROUP BY load_date
