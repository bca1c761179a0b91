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
SELECT record_id,
    CAST(desert_price_v IS NOT NULL AS INTEGER) AS is_desert,
    CAST(luxe_name IS NOT NULL AS INTEGER) AS is_luxe,
    final_price_v AS final_price
FROM q
