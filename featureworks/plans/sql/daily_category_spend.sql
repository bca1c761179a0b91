WITH t AS (
  SELECT customer_id, transaction_date, category,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM transactions
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT CAST(transaction_date AS DATE) AS day, category,
    COUNT(*) AS rows,
    COUNT(DISTINCT customer_id) AS customers,
    COALESCE(CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS total
FROM t
GROUP BY CAST(transaction_date AS DATE), category
