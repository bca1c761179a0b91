SELECT customer_id, MAX(transaction_date) AS last_transaction,
    CAST(FLOOR((epoch_us((SELECT MAX(created_at) FROM transactions)) - epoch_us(MAX(transaction_date))) / 86400000000.0) AS BIGINT) AS recency_days
FROM transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
