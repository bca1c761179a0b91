WITH purchases AS (
  SELECT arg_min(transaction_id, (created_at, transaction_id)) AS transaction_id, customer_id, transaction_date, transaction_amount, category
  FROM (
    SELECT transaction_id, created_at, upper(trim(customer_id, ' ')) AS customer_id, transaction_date,
      CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END AS transaction_amount, lower(trim(category, ' ')) AS category
    FROM transactions)
  GROUP BY ALL
), versions AS (
  SELECT * FROM feature_snapshots
  QUALIFY row_number() OVER (PARTITION BY customer_id, created_at ORDER BY feature_id DESC) = 1
)
SELECT p.*, v.feature_id, v.created_at AS features_created_at, v.* EXCLUDE (feature_id, created_at, customer_id)
FROM purchases p
LEFT JOIN versions v ON v.feature_id = (
  SELECT arg_max(s.feature_id, s.created_at) FROM versions s
  WHERE s.customer_id = p.customer_id AND s.created_at <= p.transaction_date)
