SELECT subscription_name,
    time_bucket(INTERVAL 30 MINUTE, publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
        AS window_start,
    count(*) AS messages,
    CAST(coalesce(sum(strlen(data)), 0) AS BIGINT) AS payload_bytes,
    count(*) FILTER (reject_reason = 'malformed_json') AS malformed,
    count(reject_reason) - malformed AS invalid_fields,
    count(reject_reason) / count(*) AS reject_rate
FROM $parsed(bronze_transactions)
WHERE publish_time IS NOT NULL
GROUP BY subscription_name, window_start
