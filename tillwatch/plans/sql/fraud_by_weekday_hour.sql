WITH grid AS (
    SELECT dayname(moment) AS day_of_week, hour(moment) AS hour_of_day
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS week(moment)
)
SELECT day_of_week, hour_of_day,
    count(transaction_id) AS transaction_count,
    count(*) FILTER (is_fraud_candidate) AS fraud_count,
    fraud_count / nullif(transaction_count, 0) AS fraud_rate,
    fraud_count / nullif(transaction_count, 0)
        / (SELECT nullif(avg(CAST(is_fraud_candidate AS INT)), 0) FROM silver_core) AS lift
FROM grid LEFT JOIN $enriched(silver_core) USING (day_of_week, hour_of_day)
GROUP BY day_of_week, hour_of_day
