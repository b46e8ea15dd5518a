SELECT metric_timestamp + to_hours(hours_later) AS window_end,
    merchant_category,
    count(*) AS transaction_count,
    count(*) FILTER (is_fraud_candidate) AS fraud_count,
    fraud_count / transaction_count AS fraud_rate,
    coalesce(sum(amount) FILTER (is_fraud_candidate), 0) AS fraud_volume
FROM (SELECT *, unnest(range(1, 25)) AS hours_later FROM $enriched(silver_core))
GROUP BY window_end, merchant_category
