WITH e AS (SELECT DISTINCT * FROM subscriptions WHERE start_date <= DATE '2020-12-31'),
latest AS (
  SELECT * FROM e WHERE start_date = (SELECT MAX(start_date) FROM e AS b WHERE b.customer_id = e.customer_id)
)
SELECT plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       100.0::DOUBLE * COUNT(DISTINCT customer_id) / (SELECT COUNT(DISTINCT customer_id) FROM e) AS pct
FROM latest GROUP BY plan_id
