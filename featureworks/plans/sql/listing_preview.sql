SELECT record_id, title, price_regular, number_of_bed, rating
FROM listing_rows
ORDER BY record_id
LIMIT 5
