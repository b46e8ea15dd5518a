WITH objects AS (
    SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS publish_date,
        count(*) OVER (PARTITION BY publish_date) AS day_total,
        document
    FROM $documents(bronze_transactions)
    WHERE document IS NOT NULL
),
fields AS (
    SELECT publish_date, day_total,
        unnest(json_keys(document)) AS field_name,
        unnest(json_type(document, '$.*')) AS kind
    FROM objects
)
SELECT publish_date, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS messages,
    count(*) / max(day_total) AS share_of_day,
    CASE
        WHEN field_name = 'amount' THEN json_type = 'number'
        WHEN field_name = 'is_fraud_candidate' THEN json_type = 'boolean'
        ELSE field_name IN ('transaction_id', 'user_id', 'merchant', 'timestamp')
            AND json_type = 'string'
    END AS expected
FROM fields
GROUP BY publish_date, field_name, json_type
