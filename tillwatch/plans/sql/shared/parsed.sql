-- Adds the six typed payload fields and `reject_reason`.
WITH texts AS (
    SELECT *,
        list_transform(
            json_extract(document, [
                '$.transaction_id', '$.user_id', '$.amount', '$.merchant', '$.timestamp',
                '$.is_fraud_candidate'
            ]),
            lambda value: CASE WHEN json_type(value) NOT IN ('OBJECT', 'ARRAY', 'NULL')
                THEN value ->> '$' END
        ) AS fields
    FROM $documents($rows)
),
typed AS (
    SELECT * EXCLUDE (fields),
        fields[1] AS transaction_id,
        fields[2] AS user_id,
        CASE WHEN regexp_full_match(fields[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(fields[3] AS DOUBLE))
        THEN TRY_CAST(fields[3] AS DOUBLE) END AS amount,
        fields[4] AS merchant,
        CASE WHEN NOT starts_with(fields[5], '0000') AND regexp_full_match(
            fields[5], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z'
        )
        THEN TRY_CAST(left(rtrim(fields[5], 'Z'), 26) AS TIMESTAMP) AT TIME ZONE 'UTC'
        END AS transaction_timestamp,
        CASE lower(fields[6]) WHEN 'true' THEN true WHEN 'false' THEN false
        END AS is_fraud_candidate
    FROM texts
)
SELECT *,
    CASE
        WHEN document IS NULL THEN 'malformed_json'
        WHEN transaction_id IS NULL THEN 'invalid_transaction_id'
        WHEN user_id IS NULL THEN 'invalid_user_id'
        WHEN amount IS NULL THEN 'invalid_amount'
        WHEN merchant IS NULL THEN 'invalid_merchant'
        WHEN transaction_timestamp IS NULL THEN 'invalid_timestamp'
        WHEN is_fraud_candidate IS NULL THEN 'invalid_is_fraud_candidate'
    END AS reject_reason
FROM typed
