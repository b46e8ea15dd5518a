WITH runs AS (
    SELECT DISTINCT run_time FROM scheduled_runs
    WHERE job_name = 'silver' AND run_state = 'SUCCEEDED'
),
trials AS (
    SELECT publish_time, CAST(unnest([15, 30, 60, 120, 360, 1440]) AS BIGINT) AS lookback_minutes
    FROM bronze_transactions
),
counted AS (
    SELECT lookback_minutes, (
        SELECT count(*) FROM runs
        WHERE run_time >= publish_time
            AND epoch_us(run_time) < epoch_us(publish_time) + lookback_minutes * 60000000
    ) AS reads
    FROM trials
)
SELECT CAST(lookback_minutes AS BIGINT) AS lookback_minutes, count(reads) AS messages,
    count(*) FILTER (reads = 0) AS missed_messages, avg(reads) AS reads_per_message
FROM unnest([15, 30, 60, 120, 360, 1440]) AS candidates(lookback_minutes)
LEFT JOIN counted USING (lookback_minutes)
GROUP BY ALL
