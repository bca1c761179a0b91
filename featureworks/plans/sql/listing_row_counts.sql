SELECT feed, COUNT(*) AS rows,
    COUNT(CASE WHEN feed = 'desert' THEN price_desert ELSE price_regular END) AS priced
FROM listing_rows
GROUP BY feed
