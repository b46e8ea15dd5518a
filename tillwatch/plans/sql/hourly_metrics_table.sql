SELECT row_number() OVER (ORDER BY metric_timestamp DESC) AS recency_rank, *
FROM $fraud_metrics(silver_core)
QUALIFY recency_rank <= 24
