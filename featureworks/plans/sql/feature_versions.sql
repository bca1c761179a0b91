SELECT customer_id, COUNT(*) AS versions, COUNT(DISTINCT created_at) AS runs,
    MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at
FROM feature_snapshots
GROUP BY customer_id
