SELECT record_id, COALESCE(CAST(NULLIF(regexp_extract(number_of_bed, '[0-9]+', 0), '') AS DOUBLE), 0) AS number_of_beds FROM listing_rows
