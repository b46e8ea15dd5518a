WITH timed AS (SELECT * FROM $loaded(silver_core)),
silver AS (
    SELECT metric_timestamp, merchant, load_time,
        transaction_timestamp + INTERVAL 24 HOUR AS last_chance
    FROM $enriched(timed)
),
runs AS (SELECT DISTINCT job_name, run_time FROM scheduled_runs WHERE run_state = 'SUCCEEDED'),
seen AS (
    SELECT job_name, run_time, metric_timestamp,
        if(job_name = 'gold_merchant_analytics', merchant, '') AS part,
        count(*) AS seen_rows
    FROM silver JOIN runs ON run_time >= load_time AND run_time <= last_chance
    GROUP BY ALL
),
frozen AS (
    SELECT * FROM seen
    QUALIFY run_time = min(run_time) OVER (PARTITION BY job_name, metric_timestamp, part)
),
held AS (
    SELECT metric_timestamp,
        min(run_time) FILTER (job_name = 'gold_fraud_metrics') AS frozen_at,
        sum(seen_rows) FILTER (job_name = 'gold_fraud_metrics') AS in_fraud,
        sum(seen_rows) FILTER (job_name = 'gold_merchant_analytics') AS in_merchant
    FROM frozen
    GROUP BY metric_timestamp
),
actual AS (SELECT metric_timestamp, count(*) AS actual_transactions FROM silver GROUP BY ALL)
SELECT metric_timestamp, actual_transactions, frozen_at,
    CAST(coalesce(in_fraud, 0) AS BIGINT) AS fraud_table_transactions,
    CAST(coalesce(in_merchant, 0) AS BIGINT) AS merchant_table_transactions,
    least(fraud_table_transactions, merchant_table_transactions) < actual_transactions
        AS needs_repair
FROM actual LEFT JOIN held USING (metric_timestamp)
