WITH added AS (
    SELECT * FROM $parsed(bronze_transactions) ANTI JOIN silver_core USING (transaction_id)
    WHERE reject_reason IS NULL AND publish_time > TIMESTAMPTZ '2026-03-29 17:40:00+00'
)
SELECT *, TIMESTAMPTZ '2026-03-29 18:40:00+00' AS ingestion_timestamp
FROM $silver_rows(added)
