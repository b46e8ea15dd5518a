-- Adds silver's derived columns, and the transaction's hour and date.
SELECT *,
    CAST(CASE
        WHEN is_fraud_candidate THEN if(amount > 1000 AND NOT isnan(amount), 0.9, 0.7)
        ELSE if(amount > 500 AND NOT isnan(amount), 0.3, 0.1)
    END AS DOUBLE) AS risk_score,
    CASE
        WHEN amount < 50 THEN 'Small (<$50)'
        WHEN amount < 200 THEN 'Medium ($50-$200)'
        WHEN amount < 1000 THEN 'Large ($200-$1000)'
        ELSE 'Very Large (>$1000)'
    END AS amount_bucket,
    hour(transaction_timestamp AT TIME ZONE 'UTC') AS hour_of_day,
    dayname(transaction_timestamp AT TIME ZONE 'UTC') AS day_of_week,
    CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date,
    date_trunc('hour', transaction_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
        AS metric_timestamp
FROM $categorized($rows)
