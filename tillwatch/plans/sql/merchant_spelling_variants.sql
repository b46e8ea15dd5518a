WITH names AS (
    SELECT merchant, merchant_category, count(*) AS transactions
    FROM $categorized(silver_core)
    GROUP BY ALL
)
SELECT merchant,
    first_value(merchant) OVER alike AS usual_spelling,
    transactions,
    first_value(transactions) OVER alike AS usual_transactions,
    first_value(merchant_category) OVER alike <> merchant_category AS category_differs
FROM names
WINDOW alike AS (
    PARTITION BY translate(merchant, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY transactions DESC, merchant
)
QUALIFY merchant <> usual_spelling
