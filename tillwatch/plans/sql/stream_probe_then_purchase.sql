SELECT purchase.transaction_id, purchase.user_id, purchase.transaction_timestamp, purchase.amount,
    count(DISTINCT probe.transaction_id) AS probe_count,
    min(probe.transaction_timestamp) AS first_probe_at
FROM silver_core AS purchase
JOIN silver_core AS probe ON probe.user_id = purchase.user_id
    AND probe.transaction_timestamp < purchase.transaction_timestamp
    AND probe.transaction_timestamp >= purchase.transaction_timestamp - INTERVAL 10 MINUTE
WHERE isfinite(purchase.amount) AND purchase.amount > 500 AND probe.amount > 0 AND probe.amount < 2
GROUP BY ALL
