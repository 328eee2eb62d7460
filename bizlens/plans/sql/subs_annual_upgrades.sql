SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers FROM subscriptions
WHERE plan_id = 3 AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
