WITH l AS (SELECT * FROM feature_snapshots QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC, feature_id DESC) = 1),
r AS (
  SELECT avg_transaction_amount AS y, rolling_7d_mean_amount AS p FROM l
  WHERE avg_transaction_amount IS NOT NULL AND rolling_7d_mean_amount IS NOT NULL
),
m AS (
  SELECT AVG((y - p) * (y - p)) AS mse,
         CASE WHEN MIN(y) <> MAX(y) THEN 1 - AVG((y - p) * (y - p)) / VAR_POP(y) END AS r2,
         AVG(ABS(y - p)) AS mae
  FROM r
)
SELECT 'mse' AS metric, (mse) AS value FROM m
UNION ALL SELECT 'r2', (r2) FROM m
UNION ALL SELECT 'mae', (mae) FROM m
