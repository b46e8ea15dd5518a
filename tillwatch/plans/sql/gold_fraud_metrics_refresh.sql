WITH timed AS (SELECT * FROM $loaded(silver_core)),
actions AS (
    SELECT metric_timestamp,
        CASE
            WHEN max(load_time) <= TIMESTAMPTZ '2026-03-28 12:00:00+00' THEN 'kept'
            WHEN min(load_time) > TIMESTAMPTZ '2026-03-28 12:00:00+00' THEN 'inserted'
            ELSE 'updated'
        END AS refresh_action
    FROM $enriched(timed)
    GROUP BY metric_timestamp
)
SELECT * FROM $fraud_metrics(silver_core) JOIN actions USING (metric_timestamp)
