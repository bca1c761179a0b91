WITH t AS (
  SELECT transaction_id, customer_id, transaction_date, category,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM transactions
  WHERE customer_id IS NOT NULL
)
SELECT customer_id,
    CAST(COUNT(CASE WHEN category = 'clothing' THEN amount END) AS DOUBLE) AS clothing_count_amount,
    CAST(COUNT(CASE WHEN category = 'electronics' THEN amount END) AS DOUBLE) AS electronics_count_amount,
    CAST(COUNT(CASE WHEN category = 'entertainment' THEN amount END) AS DOUBLE) AS entertainment_count_amount,
    CAST(COUNT(CASE WHEN category = 'grocery' THEN amount END) AS DOUBLE) AS grocery_count_amount,
    CAST(COALESCE(CAST(SUM(CAST(CASE WHEN category = 'clothing' THEN amount END AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(CASE WHEN category = 'clothing' THEN amount END), 0), 0) AS DOUBLE) AS clothing_mean_amount,
    CAST(COALESCE(CAST(SUM(CAST(CASE WHEN category = 'electronics' THEN amount END AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(CASE WHEN category = 'electronics' THEN amount END), 0), 0) AS DOUBLE) AS electronics_mean_amount,
    CAST(COALESCE(CAST(SUM(CAST(CASE WHEN category = 'entertainment' THEN amount END AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(CASE WHEN category = 'entertainment' THEN amount END), 0), 0) AS DOUBLE) AS entertainment_mean_amount,
    CAST(COALESCE(CAST(SUM(CAST(CASE WHEN category = 'grocery' THEN amount END AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(CASE WHEN category = 'grocery' THEN amount END), 0), 0) AS DOUBLE) AS grocery_mean_amount,
    CAST(COALESCE(CAST(SUM(CAST(CASE WHEN category = 'clothing' THEN amount END AS DECIMAL(18,2))) AS DOUBLE), 0) AS DOUBLE) AS clothing_sum_amount,
    CAST(COALESCE(CAST(SUM(CAST(CASE WHEN category = 'electronics' THEN amount END AS DECIMAL(18,2))) AS DOUBLE), 0) AS DOUBLE) AS electronics_sum_amount,
    CAST(COALESCE(CAST(SUM(CAST(CASE WHEN category = 'entertainment' THEN amount END AS DECIMAL(18,2))) AS DOUBLE), 0) AS DOUBLE) AS entertainment_sum_amount,
    CAST(COALESCE(CAST(SUM(CAST(CASE WHEN category = 'grocery' THEN amount END AS DECIMAL(18,2))) AS DOUBLE), 0) AS DOUBLE) AS grocery_sum_amount
FROM t
GROUP BY customer_id
