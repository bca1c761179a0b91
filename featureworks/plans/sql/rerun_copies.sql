WITH d AS (
  SELECT * FROM transactions
  QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
),
g AS (
  SELECT customer_id, transaction_date, transaction_amount, category,
         FIRST(transaction_id ORDER BY created_at, transaction_id) AS original_id,
         COUNT(*) AS n
  FROM d
  GROUP BY customer_id, transaction_date, transaction_amount, category
)
SELECT d.transaction_id, g.original_id
FROM d JOIN g
  ON d.customer_id IS NOT DISTINCT FROM g.customer_id
 AND d.transaction_date IS NOT DISTINCT FROM g.transaction_date
 AND d.transaction_amount IS NOT DISTINCT FROM g.transaction_amount
 AND d.category IS NOT DISTINCT FROM g.category
WHERE g.n > 1 AND d.transaction_id <> g.original_id
