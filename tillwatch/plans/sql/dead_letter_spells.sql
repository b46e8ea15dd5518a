WITH hourly AS (
    SELECT reject_reason, date_trunc('hour', publish_time AT TIME ZONE 'UTC') AS publish_hour,
        count(*) AS letters, min(publish_time) AS earliest, max(publish_time) AS latest
    FROM $parsed(bronze_transactions)
    WHERE reject_reason IS NOT NULL AND publish_time IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, publish_hour - INTERVAL 1 HOUR IS DISTINCT FROM
        lag(publish_hour) OVER (PARTITION BY reject_reason ORDER BY publish_hour) AS opens
    FROM hourly
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY reject_reason ORDER BY publish_hour) AS spell
    FROM marked
)
SELECT reject_reason, min(earliest) AS first_rejected_at, max(latest) AS last_rejected_at,
    count(*) AS hours, CAST(sum(letters) AS BIGINT) AS rejects, max(letters) AS worst_hour_rejects
FROM numbered
GROUP BY reject_reason, spell
