SELECT customer_id, plan_id, start_date, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
       CAST(RANK() OVER (PARTITION BY customer_id ORDER BY start_date) AS INTEGER) AS plan_rank
FROM (SELECT DISTINCT * FROM subscriptions) AS e
