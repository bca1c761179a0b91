WITH t AS (
  SELECT transaction_id, customer_id, transaction_date, category,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM transactions
  WHERE customer_id IS NOT NULL
)
SELECT customer_id,
    CAST(SUM(CASE WHEN isodow(transaction_date) IN (6, 7) THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS weekend_transaction_ratio,
    CAST(SUM(CASE WHEN hour(transaction_date) BETWEEN 9 AND 17 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS business_hour_ratio
FROM t
GROUP BY customer_id
