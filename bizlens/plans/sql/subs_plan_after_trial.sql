WITH r AS (
  SELECT customer_id, plan_id, start_date, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
         RANK() OVER (PARTITION BY customer_id ORDER BY start_date) AS plan_rank
  FROM (SELECT DISTINCT * FROM subscriptions) AS e
)
SELECT plan_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       100.0::DOUBLE * COUNT(DISTINCT customer_id) / (SELECT COUNT(DISTINCT customer_id) FROM r) AS pct
FROM r WHERE plan_rank = 2 GROUP BY plan_name
