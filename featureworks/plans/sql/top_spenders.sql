WITH t AS (
  SELECT customer_id,
         COALESCE(CAST(SUM(CAST(CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS DECIMAL(18,2))) AS DOUBLE), 0) AS total_amount
  FROM transactions
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, total_amount,
    CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, customer_id ASC) AS INTEGER) AS rank
FROM t
ORDER BY total_amount DESC, customer_id ASC
LIMIT 10
