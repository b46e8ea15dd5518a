SELECT metric_timestamp, fraud_rate FROM $fraud_metrics(silver_core)
