SELECT lag(publish_time) OVER (ORDER BY publish_time) AS gap_start,
    publish_time AS gap_end,
    (epoch_us(publish_time) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM bronze_transactions
WHERE publish_time IS NOT NULL
QUALIFY gap_seconds > 300
