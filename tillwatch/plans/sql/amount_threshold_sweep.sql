WITH amounts AS (
    SELECT amount AS threshold, count(*) AS total, count(*) FILTER (is_fraud_candidate) AS flagged
    FROM silver_core
    WHERE isfinite(amount)
    GROUP BY amount
)
SELECT threshold,
    CAST(sum(total) OVER above - total AS BIGINT) AS alerts,
    CAST(sum(flagged) OVER above - flagged AS BIGINT) AS flagged_alerts,
    flagged_alerts / nullif(alerts, 0) AS alert_precision,
    flagged_alerts / nullif(sum(flagged) OVER (), 0) AS alert_recall,
    (alerts - flagged_alerts) / nullif(sum(total - flagged) OVER (), 0) AS false_alarm_rate
FROM amounts
WINDOW above AS (ORDER BY threshold DESC)
