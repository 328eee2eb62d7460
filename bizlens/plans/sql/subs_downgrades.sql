WITH r AS (
  SELECT customer_id, plan_id, start_date, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
         RANK() OVER (PARTITION BY customer_id ORDER BY start_date) AS plan_rank
  FROM (SELECT DISTINCT * FROM subscriptions) AS e
)
SELECT p.customer_id, CAST(COUNT(*) AS BIGINT) AS pairs
FROM r p JOIN r b ON b.customer_id = p.customer_id AND b.plan_rank > p.plan_rank
WHERE p.plan_id = 2 AND b.plan_id = 1
GROUP BY p.customer_id
