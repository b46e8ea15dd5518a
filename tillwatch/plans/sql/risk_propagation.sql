WITH RECURSIVE scores AS (
    SELECT 0 AS step, user_id AS node_id,
        avg(CAST(is_fraud_candidate AS INT)) AS own_rate, own_rate AS score
    FROM silver_core
    GROUP BY user_id
    UNION ALL
    -- Odd steps score the merchants from their users, even steps the users from their merchants.
    SELECT step + 1, target, avg(flag),
        if(step % 2 = 0, avg(score), 0.15 * avg(flag) + 0.85 * avg(score))
    FROM scores
    JOIN (
        SELECT 0 AS parity, user_id AS source, merchant AS target,
            CAST(is_fraud_candidate AS INT) AS flag
        FROM silver_core
        UNION ALL
        SELECT 1, merchant, user_id, CAST(is_fraud_candidate AS INT) FROM silver_core
    ) ON parity = step % 2 AND source = node_id
    WHERE step < 20
    GROUP BY step, target
)
SELECT if(step = 20, 'user', 'merchant') AS node_type, node_id, own_rate, score AS propagated_risk
FROM scores
WHERE step >= 19
