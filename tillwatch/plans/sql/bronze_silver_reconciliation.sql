WITH sides AS (
    SELECT *, 'bronze' AS side FROM $parsed(bronze_transactions) WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT *, 'silver' AS side FROM silver_core
),
versions AS (
    SELECT *, (user_id, amount, merchant, transaction_timestamp, is_fraud_candidate) AS version
    FROM sides
),
ids AS (
    SELECT CAST(min(transaction_timestamp) AT TIME ZONE 'UTC' AS DATE) AS event_date,
        count(*) FILTER (side = 'bronze') AS in_bronze,
        count(*) FILTER (side = 'silver') AS in_silver,
        count(DISTINCT (side, version)) = 2 * count(DISTINCT version) AS same_versions
    FROM versions
    GROUP BY transaction_id
)
SELECT event_date,
    CASE
        WHEN in_silver = 0 THEN 'bronze_only'
        WHEN in_bronze = 0 THEN 'silver_only'
        WHEN same_versions THEN 'equal'
        ELSE 'different'
    END AS match_status,
    count(*) AS transactions,
    CAST(sum(in_bronze) AS BIGINT) AS bronze_rows,
    CAST(sum(in_silver) AS BIGINT) AS silver_rows
FROM ids
GROUP BY event_date, match_status
