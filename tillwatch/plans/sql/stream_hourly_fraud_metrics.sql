SELECT * FROM $fraud_metrics(silver_core)
