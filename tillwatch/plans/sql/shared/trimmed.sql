-- The amounts within three deviations of their merchant's mean.
SELECT *
FROM $rows
WINDOW own AS (PARTITION BY merchant)
QUALIFY min(amount) OVER own = max(amount) OVER own
    OR abs(amount - avg(amount) OVER own) <= 3 * stddev_samp(amount) OVER own
