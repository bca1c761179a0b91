WITH r AS (
  SELECT 'null_customer' AS rule, customer_id IS NULL AS failed FROM transactions
  UNION ALL SELECT 'bad_customer', customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, 'CUST_[0-9]{3,}') FROM transactions
  UNION ALL SELECT 'null_date', transaction_date IS NULL FROM transactions
  UNION ALL SELECT 'missing_amount', transaction_amount IS NULL OR isnan(transaction_amount) FROM transactions
  UNION ALL SELECT 'negative_amount', NOT isnan(transaction_amount) AND transaction_amount < 0 FROM transactions
  UNION ALL SELECT 'unknown_category', category IS NULL OR category NOT IN ('grocery', 'electronics', 'clothing', 'entertainment') FROM transactions
  UNION ALL SELECT 'late', epoch_us(created_at) - epoch_us(transaction_date) > 2 * 86400000000 FROM transactions
  UNION ALL SELECT 'future', created_at < transaction_date FROM transactions
)
SELECT rule, COUNT(*) FILTER (WHERE failed) AS failures
FROM r
GROUP BY rule
