WITH purchases AS (
  SELECT arg_min(transaction_id, (created_at, transaction_id)) AS transaction_id, customer_id, transaction_date, transaction_amount, category
  FROM (
    SELECT transaction_id, created_at, upper(trim(customer_id, ' ')) AS customer_id, transaction_date,
      CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END AS transaction_amount, lower(trim(category, ' ')) AS category
    FROM transactions)
  GROUP BY ALL
)
, folded AS (
  SELECT *, transaction_id % 5 AS fold FROM purchases WHERE transaction_amount IS NOT NULL
), means AS (
  SELECT p.transaction_id, p.transaction_amount, p.customer_id, p.category, p.fold, m.mean
  FROM folded p LEFT JOIN (
    SELECT f.fold, avg(o.transaction_amount) AS mean FROM (SELECT DISTINCT fold FROM folded) f JOIN folded o ON o.fold <> f.fold GROUP BY f.fold
  ) m USING (fold)
), customers AS (SELECT customer_id, fold, count(*) AS n, sum(transaction_amount) AS s FROM folded GROUP BY ALL
), categories AS (SELECT category, fold, count(*) AS n, sum(transaction_amount) AS s FROM folded GROUP BY ALL
)
SELECT transaction_id, transaction_amount,
  (coalesce((SELECT sum(s) FROM customers c WHERE c.customer_id = m.customer_id AND c.fold <> m.fold), 0) + 20 * mean)
    / (coalesce((SELECT sum(n) FROM customers c WHERE c.customer_id = m.customer_id AND c.fold <> m.fold), 0) + 20) AS customer_value,
  (coalesce((SELECT sum(s) FROM categories c WHERE c.category = m.category AND c.fold <> m.fold), 0) + 20 * mean)
    / (coalesce((SELECT sum(n) FROM categories c WHERE c.category = m.category AND c.fold <> m.fold), 0) + 20) AS category_value
FROM means m
