WITH purchases AS (
  SELECT arg_min(transaction_id, (created_at, transaction_id)) AS transaction_id, customer_id, transaction_date, transaction_amount, category
  FROM (
    SELECT transaction_id, created_at, upper(trim(customer_id, ' ')) AS customer_id, transaction_date,
      CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END AS transaction_amount, lower(trim(category, ' ')) AS category
    FROM transactions)
  GROUP BY ALL
)
, gaps AS (
  SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS pause
  FROM purchases WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (pause >= INTERVAL 168 HOUR) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS session FROM gaps
)
SELECT customer_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end, count(*) AS purchases,
  coalesce(sum(transaction_amount), 0) AS total_amount
FROM numbered GROUP BY customer_id, session
