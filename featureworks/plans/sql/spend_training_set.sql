WITH l AS (SELECT * FROM feature_snapshots QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC, feature_id DESC) = 1)
SELECT customer_id, avg_transaction_amount AS label,
    std_transaction_amount, min_transaction_amount, max_transaction_amount, transaction_count,
    rolling_7d_mean_amount, rolling_7d_std_amount,
    CASE WHEN most_frequent_category = 'clothing' THEN 1 ELSE 0 END AS mode_clothing,
    CASE WHEN most_frequent_category = 'electronics' THEN 1 ELSE 0 END AS mode_electronics,
    CASE WHEN most_frequent_category = 'entertainment' THEN 1 ELSE 0 END AS mode_entertainment,
    CASE WHEN most_frequent_category = 'grocery' THEN 1 ELSE 0 END AS mode_grocery
FROM l
