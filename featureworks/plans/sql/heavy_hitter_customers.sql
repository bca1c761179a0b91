WITH c AS (
  SELECT customer_id, COUNT(*) AS rows_estimate
  FROM transactions
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, rows_estimate
FROM c
WHERE rows_estimate >= 0.01 * (SELECT SUM(rows_estimate) FROM c)
