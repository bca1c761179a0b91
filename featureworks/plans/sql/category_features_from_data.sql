WITH t AS (
  SELECT customer_id, category,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM transactions
  WHERE customer_id IS NOT NULL AND category IS NOT NULL
)
SELECT customer_id, category, COUNT(amount) AS count_amount,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(amount) AS mean_amount,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_amount
FROM t
GROUP BY customer_id, category
HAVING COUNT(amount) > 0
