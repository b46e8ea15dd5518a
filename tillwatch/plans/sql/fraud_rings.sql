WITH RECURSIVE members AS (
    SELECT DISTINCT merchant, metric_timestamp, user_id
    FROM $enriched(silver_core)
    QUALIFY is_fraud_candidate
        AND avg(is_fraud_candidate::INT) OVER (PARTITION BY merchant, metric_timestamp) >= 0.5
),
links AS (
    SELECT DISTINCT one.user_id, other.user_id AS partner
    FROM members AS one JOIN members AS other USING (merchant, metric_timestamp)
    WHERE one.user_id <> other.user_id
),
reached AS (
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE origin < partner
),
labels AS (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id),
rings AS (
    SELECT ring_id,
        count(DISTINCT user_id) AS ring_size,
        count(DISTINCT (merchant, metric_timestamp)) AS ring_merchant_hours
    FROM labels JOIN members USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_size, ring_merchant_hours FROM labels JOIN rings USING (ring_id)
