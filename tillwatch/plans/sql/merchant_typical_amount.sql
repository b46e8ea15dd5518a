WITH positive AS (
    SELECT merchant, amount, count(*) OVER (PARTITION BY merchant) AS transaction_count
    FROM silver_core
    WHERE isfinite(amount) AND amount > 0
),
first_pass AS (SELECT * FROM $trimmed(positive)),
second_pass AS (SELECT * FROM $trimmed(first_pass)),
third_pass AS (SELECT * FROM $trimmed(second_pass)),
fourth_pass AS (SELECT * FROM $trimmed(third_pass))
SELECT merchant, transaction_count,
    count(*) AS kept_count, avg(amount) AS typical_amount, max(amount) AS highest_kept
FROM $trimmed(fourth_pass)
GROUP BY merchant, transaction_count
