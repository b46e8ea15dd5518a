WITH lags AS (
    SELECT date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS publish_hour,
        epoch_us(publish_time) - epoch_us(transaction_timestamp) AS lag_us
    FROM $parsed(bronze_transactions)
    WHERE reject_reason IS NULL AND publish_time IS NOT NULL
)
SELECT publish_hour,
    count(*) AS messages,
    count(*) FILTER (lag_us < 0) AS future_dated,
    count(*) FILTER (lag_us > 1000000) AS over_1s,
    count(*) FILTER (lag_us > 3600000000) AS over_1h,
    count(*) FILTER (lag_us > 86400000000) AS over_24h,
    list(lag_us ORDER BY lag_us)[(count(*) * 50 + 99) // 100] AS p50_lag_us,
    list(lag_us ORDER BY lag_us)[(count(*) * 99 + 99) // 100] AS p99_lag_us,
    max(lag_us) AS max_lag_us
FROM lags
GROUP BY publish_hour
