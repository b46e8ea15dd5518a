-- Adds the merchant's category under the current and the earlier map.
SELECT *,
    CASE
        WHEN merchant IN ('Amazon', 'Apple', 'Steam') THEN 'E-commerce'
        WHEN merchant IN ('Walmart', 'Target') THEN 'Retail'
        WHEN merchant = 'Local_Cafe' THEN 'Food & Beverage'
        WHEN merchant = 'Gas_Station' THEN 'Fuel'
        ELSE 'Other'
    END AS merchant_category,
    if(merchant_category IN ('Retail', 'Fuel'), 'Other', merchant_category) AS earlier_category
FROM $rows
