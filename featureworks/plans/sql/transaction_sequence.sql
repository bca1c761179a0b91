SELECT transaction_id, customer_id, transaction_date,
    ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS LAST, transaction_id ASC) AS seq
FROM transactions
WHERE customer_id IS NOT NULL
