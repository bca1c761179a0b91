WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(replace(price_regular, '$', ''), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(replace(price_regular, '$', ''), ',', '') AS DOUBLE) END AS regular_price_v,
    CASE WHEN regexp_full_match(replace(replace(price_desert, '$', ''), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(replace(price_desert, '$', ''), ',', '') AS DOUBLE) END AS desert_price_v,
    CASE WHEN regexp_full_match(replace(replace(offer_price, '$', ''), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(replace(replace(offer_price, '$', ''), ',', '') AS DOUBLE) END AS offer_price_v
  FROM listing_rows
),
q AS (
  SELECT *, COALESCE(desert_price_v, regular_price_v) AS final_price_v, CASE WHEN contains(title, 'cabin') THEN 'cabin' WHEN contains(title, 'house') THEN 'house' WHEN contains(title, 'apartment') THEN 'apartment' WHEN contains(title, 'villa') THEN 'villa' WHEN contains(title, 'chalet') THEN 'chalet' ELSE 'other' END AS property_type_v
  FROM p
)
SELECT record_id, title, detail, details AS additional_details,
    CAST(COALESCE(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(date, '%m/%d/%Y') AS DATE) END, DATE '1900-01-01') AS TIMESTAMP) AS listing_date,
    regular_price_v AS regular_price, desert_price_v AS desert_price, offer_price_v AS offer_price,
    COALESCE(review_and_rating, 'No reviews') AS review_rating,
    COALESCE(CAST(NULLIF(regexp_extract(number_of_bed, '[0-9]+', 0), '') AS DOUBLE), 0) AS number_of_beds,
    luxe_name, COALESCE(distance, 'Unknown') AS distance, desert_name,
    COALESCE(CASE WHEN regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rating AS DOUBLE) END, 0) AS rating
FROM q
