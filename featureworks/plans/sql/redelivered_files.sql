WITH g AS (
  SELECT file_name, body, FIRST(file_id ORDER BY received_at, file_id) AS first_file_id, COUNT(*) AS n
  FROM listing_files
  GROUP BY file_name, body
)
SELECT f.file_id, g.first_file_id
FROM listing_files AS f JOIN g ON f.file_name = g.file_name AND f.body = g.body
WHERE g.n > 1 AND f.file_id <> g.first_file_id
