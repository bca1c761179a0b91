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
),
tr AS (SELECT * FROM q WHERE final_price_v > 0 AND final_price_v < 10000),
f AS (
  SELECT record_id,
    COALESCE(CAST(NULLIF(regexp_extract(number_of_bed, '[0-9]+', 0), '') AS DOUBLE), 0) AS number_of_beds,
    COALESCE(CASE WHEN regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(rating AS DOUBLE) END, 0) AS rating,
    CAST(desert_price_v IS NOT NULL AS DOUBLE) AS is_desert,
    CAST(luxe_name IS NOT NULL AS DOUBLE) AS is_luxe,
    CASE WHEN property_type_v = 'apartment' THEN 1.0 ELSE 0.0 END AS property_apartment,
    CASE WHEN property_type_v = 'cabin' THEN 1.0 ELSE 0.0 END AS property_cabin,
    CASE WHEN property_type_v = 'chalet' THEN 1.0 ELSE 0.0 END AS property_chalet,
    CASE WHEN property_type_v = 'house' THEN 1.0 ELSE 0.0 END AS property_house,
    CASE WHEN property_type_v = 'other' THEN 1.0 ELSE 0.0 END AS property_other,
    CASE WHEN property_type_v = 'villa' THEN 1.0 ELSE 0.0 END AS property_villa
  FROM tr
)
SELECT record_id,
    (CASE WHEN MIN(number_of_beds) OVER () = MAX(number_of_beds) OVER () THEN 0 ELSE (number_of_beds - AVG(number_of_beds) OVER ()) / STDDEV_POP(number_of_beds) OVER () END) AS number_of_beds,
    (CASE WHEN MIN(rating) OVER () = MAX(rating) OVER () THEN 0 ELSE (rating - AVG(rating) OVER ()) / STDDEV_POP(rating) OVER () END) AS rating,
    (CASE WHEN MIN(is_desert) OVER () = MAX(is_desert) OVER () THEN 0 ELSE (is_desert - AVG(is_desert) OVER ()) / STDDEV_POP(is_desert) OVER () END) AS is_desert,
    (CASE WHEN MIN(is_luxe) OVER () = MAX(is_luxe) OVER () THEN 0 ELSE (is_luxe - AVG(is_luxe) OVER ()) / STDDEV_POP(is_luxe) OVER () END) AS is_luxe,
    (CASE WHEN MIN(property_apartment) OVER () = MAX(property_apartment) OVER () THEN 0 ELSE (property_apartment - AVG(property_apartment) OVER ()) / STDDEV_POP(property_apartment) OVER () END) AS property_apartment,
    (CASE WHEN MIN(property_cabin) OVER () = MAX(property_cabin) OVER () THEN 0 ELSE (property_cabin - AVG(property_cabin) OVER ()) / STDDEV_POP(property_cabin) OVER () END) AS property_cabin,
    (CASE WHEN MIN(property_chalet) OVER () = MAX(property_chalet) OVER () THEN 0 ELSE (property_chalet - AVG(property_chalet) OVER ()) / STDDEV_POP(property_chalet) OVER () END) AS property_chalet,
    (CASE WHEN MIN(property_house) OVER () = MAX(property_house) OVER () THEN 0 ELSE (property_house - AVG(property_house) OVER ()) / STDDEV_POP(property_house) OVER () END) AS property_house,
    (CASE WHEN MIN(property_other) OVER () = MAX(property_other) OVER () THEN 0 ELSE (property_other - AVG(property_other) OVER ()) / STDDEV_POP(property_other) OVER () END) AS property_other,
    (CASE WHEN MIN(property_villa) OVER () = MAX(property_villa) OVER () THEN 0 ELSE (property_villa - AVG(property_villa) OVER ()) / STDDEV_POP(property_villa) OVER () END) AS property_villa
FROM f
