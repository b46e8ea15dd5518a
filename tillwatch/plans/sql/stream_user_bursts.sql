WITH marked AS (
    SELECT *,
        transaction_timestamp - INTERVAL 5 MINUTE > lag(transaction_timestamp) OVER (
            PARTITION BY user_id ORDER BY transaction_timestamp
        ) AS opens
    FROM silver_core
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY transaction_timestamp) AS run
    FROM marked
)
SELECT user_id,
    min(transaction_timestamp) AS burst_start,
    max(transaction_timestamp) AS burst_end,
    count(*) AS transaction_count,
    count(*) FILTER (is_fraud_candidate) AS fraud_count,
    sum(amount) AS total_volume
FROM numbered
GROUP BY user_id, run
HAVING count(*) >= 3
