WITH e AS (
  SELECT *, LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan
  FROM (SELECT DISTINCT * FROM subscriptions) AS s
)
SELECT CAST(COUNT(DISTINCT customer_id) FILTER (
         WHERE plan_id = 1 AND prev_plan = 2 AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
       ) AS BIGINT) AS customers
FROM e
