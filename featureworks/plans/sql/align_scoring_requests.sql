SELECT request_id,
    CAST(beds AS DOUBLE) AS number_of_beds,
    CAST(rating AS DOUBLE) AS rating,
    CAST(is_desert AS INTEGER) AS is_desert,
    CAST(is_luxe AS INTEGER) AS is_luxe,
    CASE WHEN property_type = 'apartment' THEN 1 ELSE 0 END AS property_apartment,
    CASE WHEN property_type = 'cabin' THEN 1 ELSE 0 END AS property_cabin,
    CASE WHEN property_type = 'chalet' THEN 1 ELSE 0 END AS property_chalet,
    CASE WHEN property_type = 'house' THEN 1 ELSE 0 END AS property_house,
    CASE WHEN property_type = 'other' THEN 1 ELSE 0 END AS property_other,
    CASE WHEN property_type = 'villa' THEN 1 ELSE 0 END AS property_villa
FROM scoring_requests
QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
