WITH purchases AS (
  SELECT arg_min(transaction_id, (created_at, transaction_id)) AS transaction_id, customer_id, transaction_date, transaction_amount, category
  FROM (
    SELECT transaction_id, created_at, upper(trim(customer_id, ' ')) AS customer_id, transaction_date,
      CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END AS transaction_amount, lower(trim(category, ' ')) AS category
    FROM transactions)
  GROUP BY ALL
)
, customers AS (
  SELECT min(transaction_date) AS first, max(transaction_date) AS last, max(max(transaction_date)) OVER () AS latest
  FROM purchases WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_id
), lasted AS (
  SELECT CAST(floor(epoch_us(last - first) / 86400000000) AS BIGINT) AS day, last < latest - INTERVAL 90 DAY AS lost FROM customers
), losses AS (
  SELECT d.day, (SELECT count(*) FROM lasted l WHERE l.day >= d.day) AS at_risk, count(*) AS lost
  FROM lasted d WHERE d.lost GROUP BY d.day
)
SELECT day, at_risk, lost, product(1 - lost / at_risk) OVER (ORDER BY day) AS survival FROM losses
