WITH histories AS (
    SELECT transaction_id, user_id, transaction_timestamp, amount, is_fraud_candidate,
        count(*) OVER history AS history_count,
        avg(amount) OVER history AS history_mean,
        stddev_samp(amount) OVER history AS history_stddev
    FROM silver_core
    WHERE isfinite(amount)
    WINDOW history AS (
        PARTITION BY user_id ORDER BY epoch_us(transaction_timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY history_count >= 10 AND min(amount) OVER history < max(amount) OVER history
)
SELECT *, (amount - history_mean) / history_stddev AS z_score
FROM histories
WHERE z_score > 3
