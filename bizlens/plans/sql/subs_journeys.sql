SELECT DISTINCT customer_id, plan_id, start_date, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name
FROM subscriptions WHERE customer_id IN (1, 2, 11, 13, 15, 16, 18, 19)
