WITH g AS (
  SELECT feed, title, detail, details, date, price_regular, price_desert, offer_price, review_and_rating, number_of_bed, luxe_name, distance, desert_name, rating, MIN(record_id) AS kept_record_id, COUNT(*) AS n
  FROM listing_rows
  GROUP BY feed, title, detail, details, date, price_regular, price_desert, offer_price, review_and_rating, number_of_bed, luxe_name, distance, desert_name, rating
)
SELECT r.record_id, g.kept_record_id
FROM listing_rows AS r JOIN g
  ON r.feed IS NOT DISTINCT FROM g.feed
 AND r.title IS NOT DISTINCT FROM g.title
 AND r.detail IS NOT DISTINCT FROM g.detail
 AND r.details IS NOT DISTINCT FROM g.details
 AND r.date IS NOT DISTINCT FROM g.date
 AND r.price_regular IS NOT DISTINCT FROM g.price_regular
 AND r.price_desert IS NOT DISTINCT FROM g.price_desert
 AND r.offer_price IS NOT DISTINCT FROM g.offer_price
 AND r.review_and_rating IS NOT DISTINCT FROM g.review_and_rating
 AND r.number_of_bed IS NOT DISTINCT FROM g.number_of_bed
 AND r.luxe_name IS NOT DISTINCT FROM g.luxe_name
 AND r.distance IS NOT DISTINCT FROM g.distance
 AND r.desert_name IS NOT DISTINCT FROM g.desert_name
 AND r.rating IS NOT DISTINCT FROM g.rating
WHERE g.n > 1 AND r.record_id <> g.kept_record_id
