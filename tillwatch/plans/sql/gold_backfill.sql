WITH merchants AS (
    SELECT metric_timestamp, count(DISTINCT merchant) AS merchant_rows
    FROM $enriched(silver_core)
    GROUP BY metric_timestamp
)
SELECT * FROM $fraud_metrics(silver_core) JOIN merchants USING (metric_timestamp)
