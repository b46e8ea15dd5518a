SELECT count(*) AS total_transactions, coalesce(sum(amount), 0) AS total_volume FROM silver_core
