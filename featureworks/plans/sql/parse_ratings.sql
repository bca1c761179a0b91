SELECT record_id, COALESCE(CASE WHEN regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rating AS DOUBLE) END, 0) AS rating_value FROM listing_rows
