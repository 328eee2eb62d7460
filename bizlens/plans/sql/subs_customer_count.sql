SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers FROM subscriptions
