WITH t AS (
  SELECT transaction_id, customer_id, transaction_date, category,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM transactions
  WHERE customer_id IS NOT NULL
),
cc AS (
  SELECT customer_id, category, COUNT(*) AS n FROM t WHERE category IS NOT NULL GROUP BY customer_id, category
),
m AS (
  SELECT customer_id, FIRST(category ORDER BY n DESC, category ASC) AS most_frequent_category,
         COUNT(*) AS category_diversity
  FROM cc GROUP BY customer_id
)
SELECT k.customer_id, m.most_frequent_category, COALESCE(m.category_diversity, 0) AS category_diversity
FROM (SELECT DISTINCT customer_id FROM t) AS k
LEFT JOIN m USING (customer_id)
