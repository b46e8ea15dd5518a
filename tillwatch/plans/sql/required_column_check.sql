WITH nulls AS (
    SELECT transaction_id AS id,
        list_filter(
            [
                if(transaction_id IS NULL, 'transaction_id', NULL),
                if(user_id IS NULL, 'user_id', NULL),
                if(amount IS NULL, 'amount', NULL),
                if(merchant IS NULL, 'merchant', NULL),
                if("timestamp" IS NULL, 'transaction_timestamp', NULL),
                if(is_fraud_candidate IS NULL, 'is_fraud_candidate', NULL)
            ],
            lambda name: name IS NOT NULL
        ) AS names
    FROM typed_bronze
)
SELECT column_name,
    (SELECT count(*) FROM typed_bronze) AS rows_checked,
    count(names) AS null_rows,
    count(names) FILTER (len(names) = 1) AS sole_cause_rows,
    min(id) AS first_offender,
    null_rows = 0 AS passed
FROM unnest([
    'transaction_id', 'user_id', 'amount', 'merchant', 'transaction_timestamp', 'is_fraud_candidate'
]) AS required(column_name)
LEFT JOIN nulls ON list_contains(names, column_name)
GROUP BY column_name
