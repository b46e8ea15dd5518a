WITH merchants AS (
    SELECT merchant, merchant_category,
        sum(amount) AS total_volume,
        count(*) AS transaction_count,
        count(*) FILTER (is_fraud_candidate) / count(*) AS fraud_rate
    FROM $categorized(silver_core)
    GROUP BY merchant, merchant_category
)
SELECT row_number() OVER (ORDER BY isnan(total_volume), total_volume DESC, merchant) AS volume_rank,
    *
FROM merchants
QUALIFY volume_rank <= 10
