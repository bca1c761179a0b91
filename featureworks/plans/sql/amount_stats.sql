WITH t AS (
  SELECT transaction_id, customer_id, transaction_date, category,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM transactions
  WHERE customer_id IS NOT NULL
)
SELECT customer_id,
    CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_transaction_amount,
    (STDDEV_SAMP(amount)) AS std_transaction_amount,
    MIN(amount) AS min_transaction_amount,
    MAX(amount) AS max_transaction_amount,
    COUNT(amount) AS transaction_count,
    COALESCE(CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_amount
FROM t
GROUP BY customer_id
