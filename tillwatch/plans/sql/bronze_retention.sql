SELECT data, subscription_name, message_id, publish_time, attributes,
    CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS publish_date
FROM bronze_transactions
WHERE publish_time IS NULL OR publish_date >= DATE '2026-03-28'
