SELECT plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, CAST(COUNT(*) AS BIGINT) AS events
FROM (SELECT DISTINCT * FROM subscriptions WHERE start_date >= DATE '2021-01-01') AS t
GROUP BY plan_id
