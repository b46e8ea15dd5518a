WITH added AS (
    SELECT * FROM $first_valid(bronze_transactions) ANTI JOIN silver_core USING (transaction_id)
)
SELECT *, TIMESTAMPTZ '2026-03-29 18:40:00+00' AS ingestion_timestamp
FROM $silver_rows(added)
