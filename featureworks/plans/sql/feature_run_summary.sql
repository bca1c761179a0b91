WITH c AS (
  SELECT created_at, customer_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE rolling_30d_mean_amount IS NULL) AS nulls
  FROM feature_snapshots
  GROUP BY created_at, customer_id
)
SELECT created_at, CAST(SUM(n) AS BIGINT) AS rows, COUNT(customer_id) AS customers,
    COUNT(*) FILTER (WHERE n >= 2) AS repeated_customers, CAST(SUM(nulls) AS BIGINT) AS null_rolling_30d
FROM c
GROUP BY created_at
