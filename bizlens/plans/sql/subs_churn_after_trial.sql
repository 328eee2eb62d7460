WITH r AS (
  SELECT customer_id, plan_id, start_date, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name,
         RANK() OVER (PARTITION BY customer_id ORDER BY start_date) AS plan_rank
  FROM (SELECT DISTINCT * FROM subscriptions) AS e
)
, c AS (
  SELECT COUNT(DISTINCT CASE WHEN plan_rank = 2 AND plan_id = 4 THEN customer_id END) AS churned,
         COUNT(DISTINCT customer_id) AS customers FROM r
)
SELECT CAST(churned AS BIGINT) AS churned, CAST(customers AS BIGINT) AS customers,
       CAST((2 * 100 * 1000 * churned + customers) // (2 * customers) AS DOUBLE) / 1000 AS pct
FROM c
