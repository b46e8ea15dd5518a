WITH runs AS (
    SELECT * FROM scheduled_runs
    WHERE run_time <= TIMESTAMPTZ '2026-03-29 18:45:00+00'
        AND job_name IN ('silver', 'gold_fraud_metrics', 'gold_merchant_analytics')
), marks AS (
    SELECT job_name, min(run_time) AS mark FROM runs GROUP BY job_name
    UNION SELECT job_name, run_time FROM runs WHERE run_state = 'SUCCEEDED'
    UNION SELECT job_name, TIMESTAMPTZ '2026-03-29 18:45:00+00' FROM runs
), stalls AS (
    SELECT job_name, mark AS stall_start,
        lead(mark) OVER (PARTITION BY job_name ORDER BY mark) AS stall_end
    FROM marks
    QUALIFY stall_end - stall_start > to_minutes(if(job_name = 'silver', 30, 60))
)
SELECT stalls.*,
    count(*) FILTER (run_state = 'SUCCEEDED' AND run_time = stall_end) = 0 AS ongoing,
    count(*) FILTER (run_state = 'FAILED') AS failed_runs,
    count(*) FILTER (run_state = 'PENDING') AS pending_runs,
    CASE stalls.job_name
        WHEN 'silver' THEN (
            SELECT count(*) FROM bronze_transactions
            WHERE publish_time > stall_start AND publish_time <= stall_end
        )
        ELSE (
            SELECT count(*) FROM $loaded(silver_core)
            WHERE load_time > stall_start AND load_time <= stall_end
        )
    END AS backlog_rows
FROM stalls
LEFT JOIN runs ON runs.job_name = stalls.job_name AND run_time BETWEEN stall_start AND stall_end
GROUP BY stalls.job_name, stall_start, stall_end
