WITH repaired AS (
  SELECT transaction_id, upper(trim(customer_id)) AS customer_id, transaction_date,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount,
         lower(trim(category)) AS category, batch_id, created_at
  FROM transactions
)
SELECT * FROM repaired
QUALIFY row_number() OVER (
  PARTITION BY customer_id, transaction_date, transaction_amount, category
  ORDER BY created_at, transaction_id) = 1
