SELECT merchant_category, amount_bucket,
    count(*) FILTER (risk_score = 0.1) AS risk_01,
    count(*) FILTER (risk_score = 0.3) AS risk_03,
    count(*) FILTER (risk_score = 0.7) AS risk_07,
    count(*) FILTER (risk_score = 0.9) AS risk_09,
    sum(amount) AS total_volume,
    sum(amount * risk_score) AS risk_weighted_volume
FROM $enriched(silver_core)
GROUP BY merchant_category, amount_bucket
