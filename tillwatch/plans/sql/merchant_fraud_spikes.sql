WITH hours AS (SELECT * FROM $merchant_analytics(silver_core))
SELECT later.merchant, later.metric_timestamp, later.transaction_count, later.fraud_count,
    later.fraud_rate,
    CAST(sum(earlier.transaction_count) AS BIGINT) AS baseline_transactions,
    sum(earlier.fraud_count) / sum(earlier.transaction_count) AS baseline_rate
FROM hours AS later
JOIN hours AS earlier ON earlier.merchant = later.merchant
    AND earlier.metric_timestamp < later.metric_timestamp
    AND earlier.metric_timestamp >= later.metric_timestamp - INTERVAL 24 HOUR
WHERE later.fraud_count >= 3
GROUP BY ALL
HAVING later.fraud_count * sum(earlier.transaction_count)
    > 3 * sum(earlier.fraud_count) * later.transaction_count
