SELECT user_id, printf('CUST_%03d', user_id) AS customer_id, COUNT(*) AS events
FROM events
WHERE user_id IS NOT NULL
GROUP BY user_id
