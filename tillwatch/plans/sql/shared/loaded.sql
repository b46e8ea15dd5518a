-- Adds the load time.
SELECT *, coalesce(ingestion_timestamp, transaction_timestamp) AS load_time
FROM $rows
