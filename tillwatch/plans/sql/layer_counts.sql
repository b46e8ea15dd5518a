WITH judged AS (SELECT reject_reason FROM $parsed(bronze_transactions)),
silver AS (SELECT * FROM $first_valid(bronze_transactions))
SELECT 'bronze' AS layer, count(*) AS row_count FROM judged
UNION ALL SELECT 'rejected', count(reject_reason) FROM judged
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'duplicate', count(*) - (SELECT count(*) FROM silver)
    FROM judged WHERE reject_reason IS NULL
UNION ALL SELECT 'gold_fraud_metrics', count(*) FROM $fraud_metrics(silver)
UNION ALL SELECT 'gold_merchant_analytics', count(*) FROM $merchant_analytics(silver)
