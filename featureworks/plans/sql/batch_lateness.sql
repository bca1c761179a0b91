SELECT batch_id,
    COUNT(*) AS rows,
    MIN(transaction_date) AS first_event,
    MAX(transaction_date) AS last_event,
    MAX(CAST(FLOOR((epoch_us(created_at) - epoch_us(transaction_date)) / 86400000000.0) AS BIGINT)) AS max_lag_days,
    COUNT(*) FILTER (WHERE transaction_date IS NULL) AS null_dates
FROM transactions
GROUP BY batch_id
