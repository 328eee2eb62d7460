SELECT CAST(COUNT(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END) AS BIGINT) AS churned,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       100.0::DOUBLE * COUNT(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END) / COUNT(DISTINCT customer_id) AS pct
FROM subscriptions
