WITH timed AS (SELECT * FROM $loaded(silver_core)),
counted AS (
    SELECT merchant, amount, transaction_timestamp, is_fraud_candidate
    FROM $enriched(timed)
    WHERE load_time <= metric_timestamp + INTERVAL 2 HOUR
        AND metric_timestamp + INTERVAL 2 HOUR < (SELECT max(load_time) FROM timed)
)
SELECT * FROM $merchant_analytics(counted)
