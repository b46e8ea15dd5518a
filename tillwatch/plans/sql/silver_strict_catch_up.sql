WITH runs AS (SELECT DISTINCT run_time FROM scheduled_runs WHERE job_name = 'silver'),
seen AS (
    SELECT run_time, transaction_id, reject_reason
    FROM runs JOIN $parsed(bronze_transactions)
        ON publish_time > run_time - INTERVAL 1 HOUR AND publish_time <= run_time
),
outcomes AS (
    SELECT run_time,
        count(seen.run_time) AS messages_seen,
        count(transaction_id) FILTER (reject_reason IS NOT NULL) AS bad_messages,
        if(bad_messages > 0, 'failed', 'committed') AS outcome
    FROM runs LEFT JOIN seen USING (run_time)
    GROUP BY run_time
),
added AS (
    SELECT run_time
    FROM seen JOIN outcomes USING (run_time) ANTI JOIN silver_core USING (transaction_id)
    WHERE outcome = 'committed' AND reject_reason IS NULL
    QUALIFY run_time = min(run_time) OVER (PARTITION BY transaction_id)
)
SELECT *, (SELECT count(*) FROM added WHERE added.run_time = outcomes.run_time) AS rows_added
FROM outcomes
