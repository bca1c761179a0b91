SELECT * FROM feature_snapshots QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY created_at DESC, feature_id DESC) = 1
