SELECT metric_timestamp,
    merchant AS top_merchant,
    transaction_count,
    transaction_count / sum(transaction_count) OVER (PARTITION BY metric_timestamp)
        AS share_of_hour,
    count(*) OVER (PARTITION BY metric_timestamp, transaction_count) AS tied_merchants
FROM $merchant_analytics(silver_core)
QUALIFY row_number() OVER (
    PARTITION BY metric_timestamp ORDER BY transaction_count DESC, merchant
) = 1
