WITH timed AS (SELECT *, epoch_us(transaction_timestamp) AS micros FROM silver_core)
SELECT transaction_id, user_id, transaction_timestamp,
    count(*) OVER last_hour AS count_1h,
    count(*) OVER last_day AS count_24h,
    sum(amount) OVER last_day AS volume_24h,
    count(*) FILTER (is_fraud_candidate) OVER last_day AS flagged_24h
FROM timed
WINDOW
    last_hour AS (PARTITION BY user_id ORDER BY micros RANGE 3599999999 PRECEDING),
    last_day AS (PARTITION BY user_id ORDER BY micros RANGE 86399999999 PRECEDING)
