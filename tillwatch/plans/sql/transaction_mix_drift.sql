WITH facts AS (
    SELECT CAST(transaction_timestamp AS DATE) AS event_date,
        transaction_timestamp < TIMESTAMPTZ '2026-03-23 00:00:00+00' AS is_baseline,
        unnest(['merchant', 'merchant_category', 'amount_bucket', 'hour_of_day', 'risk_score'])
            AS feature,
        unnest([merchant, merchant_category, amount_bucket, hour_of_day::TEXT, risk_score::TEXT])
            AS value
    FROM $enriched(silver_core)
), counts AS (
    SELECT days.event_date, feature, value,
        count(*) FILTER (is_baseline) AS usual, count(*) FILTER (NOT is_baseline) AS today
    FROM (SELECT DISTINCT event_date FROM facts WHERE NOT is_baseline) AS days
    JOIN facts ON is_baseline OR facts.event_date = days.event_date
    GROUP BY ALL
), shares AS (
    SELECT *,
        (today + 0.5)::DOUBLE / sum(today + 0.5) OVER side AS day_share,
        (usual + 0.5)::DOUBLE / sum(usual + 0.5) OVER side AS usual_share
    FROM counts
    WINDOW side AS (PARTITION BY event_date, feature)
)
SELECT event_date, feature,
    sum(today)::BIGINT AS transactions,
    sum(if(usual = 0, today, 0))::BIGINT AS unseen_rows,
    if(sum(usual) > 0, sum((day_share - usual_share) * ln(day_share / usual_share)), NULL) AS psi
FROM shares
GROUP BY event_date, feature
