WITH arrivals AS (
    SELECT epoch_us(publish_time) AS micros,
        date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period_start
    FROM bronze_transactions
    WHERE publish_time IS NOT NULL
)
SELECT if(grouping(period_start) = 1, 'all', 'hour') AS grain,
    period_start,
    count(*) AS message_count,
    (max(micros) - min(micros)) / 1e6 AS elapsed_seconds,
    message_count / nullif(elapsed_seconds, 0) AS messages_per_second
FROM arrivals
GROUP BY ROLLUP (period_start)
