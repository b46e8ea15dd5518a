WITH arrivals AS (
    SELECT * FROM bronze_transactions WHERE publish_time > TIMESTAMPTZ '2026-03-29 17:40:00+00'
),
added AS (SELECT * FROM $first_valid(arrivals) ANTI JOIN silver_core USING (transaction_id))
SELECT *, TIMESTAMPTZ '2026-03-29 18:40:00+00' AS ingestion_timestamp
FROM $silver_rows(added)
