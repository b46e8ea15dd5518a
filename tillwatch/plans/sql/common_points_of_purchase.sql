WITH purchases AS (
    SELECT merchant, user_id,
        EXISTS (
            SELECT 1
            FROM silver_core AS fraud
            WHERE fraud.is_fraud_candidate
                AND fraud.user_id = purchase.user_id
                AND fraud.merchant <> purchase.merchant
                AND fraud.transaction_timestamp > purchase.transaction_timestamp
                AND fraud.transaction_timestamp <= purchase.transaction_timestamp + INTERVAL 72 HOUR
        ) AS followed
    FROM silver_core AS purchase
    WHERE NOT is_fraud_candidate
)
SELECT merchant,
    count(DISTINCT user_id) AS customers,
    count(DISTINCT user_id) FILTER (followed) AS affected_customers,
    affected_customers / customers AS affected_share
FROM purchases
GROUP BY merchant
