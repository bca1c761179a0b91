SELECT record_id, CAST(COALESCE(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(date, '%m/%d/%Y') AS DATE) END, DATE '1900-01-01') AS TIMESTAMP) AS listing_date FROM listing_rows
