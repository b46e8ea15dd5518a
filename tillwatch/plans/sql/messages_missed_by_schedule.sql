WITH runs AS (
    SELECT run_time FROM scheduled_runs WHERE job_name = 'silver' AND run_state = 'SUCCEEDED'
)
SELECT message_id, publish_time,
    (SELECT min(run_time) FROM runs WHERE run_time >= publish_time) AS next_run_time,
    CASE
        WHEN publish_time IS NULL THEN 'no_publish_time'
        WHEN publish_time <= (SELECT max(run_time) FROM runs) THEN 'lookback_passed'
        ELSE 'waiting'
    END AS miss_reason
FROM bronze_transactions
WHERE NOT EXISTS (
    SELECT 1 FROM runs WHERE publish_time > run_time - INTERVAL 1 HOUR AND publish_time <= run_time
)
