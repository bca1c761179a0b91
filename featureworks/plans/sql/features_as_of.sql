WITH a AS (
  SELECT MIN(created_at) AS as_of
  FROM (SELECT DISTINCT created_at FROM feature_snapshots ORDER BY created_at DESC LIMIT 2)
)
SELECT s.* FROM feature_snapshots AS s, a
WHERE s.created_at <= a.as_of
QUALIFY ROW_NUMBER() OVER (PARTITION BY s.customer_id ORDER BY s.created_at DESC, s.feature_id DESC) = 1
