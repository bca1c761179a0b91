SELECT * FROM feature_snapshots ORDER BY created_at DESC
