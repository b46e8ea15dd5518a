WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, merchant) AS merchant_rows
    FROM $enriched(silver_core)
)
SELECT user_id,
    count(*) AS transaction_count,
    count(*) FILTER (is_fraud_candidate) AS fraud_count,
    sum(amount) AS total_volume,
    avg(risk_score) AS avg_risk_score,
    max(risk_score) AS max_risk_score,
    count(DISTINCT metric_timestamp) FILTER (is_fraud_candidate) AS high_risk_hours,
    max(transaction_timestamp) FILTER (is_fraud_candidate) AS last_flagged_at,
    count(DISTINCT merchant) AS merchant_count,
    first(merchant ORDER BY merchant_rows DESC, merchant) AS top_merchant
FROM counted
GROUP BY user_id
