SELECT transaction_id,
    CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week,
    CAST(month(transaction_date) AS INTEGER) AS month,
    CAST(hour(transaction_date) AS INTEGER) AS hour,
    CASE WHEN isodow(transaction_date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour(transaction_date) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hour
FROM transactions
