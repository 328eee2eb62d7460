SELECT customer_id, plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, start_date, CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) AS price,
       LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_date
FROM (SELECT DISTINCT * FROM subscriptions WHERE plan_id <> 0) AS e
