SELECT record_id, CASE WHEN contains(title, 'cabin') THEN 'cabin' WHEN contains(title, 'house') THEN 'house' WHEN contains(title, 'apartment') THEN 'apartment' WHEN contains(title, 'villa') THEN 'villa' WHEN contains(title, 'chalet') THEN 'chalet' ELSE 'other' END AS property_type FROM listing_rows
