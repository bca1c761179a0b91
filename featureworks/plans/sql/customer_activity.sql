WITH t AS (
  SELECT transaction_id, customer_id, transaction_date, category,
         CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS amount
  FROM transactions
  WHERE customer_id IS NOT NULL
),
r AS (
  SELECT t.*,
    ROW_NUMBER() OVER w AS seq,
    CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER w7 AS DOUBLE) / NULLIF(COUNT(amount) OVER w7, 0) AS rolling_7d_mean_amount,
    STDDEV_SAMP(amount) OVER w7 AS rolling_7d_std_amount,
    MAX(amount) OVER w7 AS rolling_7d_max_amount,
    CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER w30 AS DOUBLE) / NULLIF(COUNT(amount) OVER w30, 0) AS rolling_30d_mean_amount,
    STDDEV_SAMP(amount) OVER w30 AS rolling_30d_std_amount,
    MAX(amount) OVER w30 AS rolling_30d_max_amount,
    CAST(FLOOR((epoch_us(transaction_date) - epoch_us(LAG(transaction_date) OVER w)) / 86400000000.0) AS BIGINT) AS gap
  FROM t
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date ASC NULLS LAST, transaction_id ASC),
         w7 AS (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT customer_id,
    CAST(FLOOR((epoch_us(MAX(transaction_date)) - epoch_us(MIN(transaction_date))) / 86400000000.0) AS BIGINT) AS customer_lifetime_days,
    COUNT(transaction_date) AS total_transactions,
    CAST(SUM(gap) AS DOUBLE) / NULLIF(COUNT(gap), 0) AS avg_days_between_transactions
FROM r
GROUP BY customer_id
