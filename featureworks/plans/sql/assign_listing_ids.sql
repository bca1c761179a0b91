SELECT record_id, ROW_NUMBER() OVER (ORDER BY source_file, record_id) AS listing_id
FROM listing_rows
