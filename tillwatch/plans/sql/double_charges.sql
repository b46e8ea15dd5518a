WITH charges AS (
    SELECT DISTINCT transaction_id, user_id, merchant, amount, transaction_timestamp
    FROM silver_core
    WHERE isfinite(amount) AND amount > 0
)
SELECT *,
    lag(transaction_id) OVER same AS previous_transaction_id,
    (epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER same)) / 1e6
        AS gap_seconds
FROM charges
WINDOW same AS (
    PARTITION BY user_id, merchant, amount ORDER BY transaction_timestamp, transaction_id
)
QUALIFY previous_transaction_id <> transaction_id AND gap_seconds <= 300
