WITH morning AS (
    SELECT * FROM $loaded(silver_core)
    WHERE load_time <= TIMESTAMPTZ '2026-03-29 06:45:00+00'
        AND transaction_timestamp >= TIMESTAMPTZ '2026-03-28 06:45:00+00'
),
evening AS (
    SELECT * FROM $loaded(silver_core)
    WHERE load_time <= TIMESTAMPTZ '2026-03-29 18:45:00+00'
        AND transaction_timestamp >= TIMESTAMPTZ '2026-03-28 18:45:00+00'
),
first_run AS (SELECT * FROM $fraud_metrics(morning))
SELECT * FROM first_run
UNION ALL
SELECT * FROM $fraud_metrics(evening) ANTI JOIN first_run USING (metric_timestamp)
