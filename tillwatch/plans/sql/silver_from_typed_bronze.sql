WITH added AS (
    SELECT *
    FROM $usable_typed(typed_bronze) ANTI JOIN silver_core USING (transaction_id)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY publish_time NULLS LAST, message_id NULLS LAST, user_id, amount, merchant,
            transaction_timestamp, is_fraud_candidate
    ) = 1
)
SELECT transaction_id, user_id, amount, merchant, earlier_category AS merchant_category,
    transaction_timestamp, is_fraud_candidate, risk_score, amount_bucket, hour_of_day, day_of_week,
    TIMESTAMPTZ '2026-03-29 18:40:00+00' AS ingestion_timestamp
FROM $enriched(added)
