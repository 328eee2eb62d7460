WITH e AS (
  SELECT *, LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan,
            LAG(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_start
  FROM (SELECT DISTINCT * FROM subscriptions) AS s
), eff AS (
  SELECT *, CASE WHEN prev_plan = 2 AND plan_id = 3
                 THEN (SELECT MIN(CAST(prev_start + to_months(CAST(k AS INTEGER)) AS DATE)) FROM range(0, 400) AS r(k)
                       WHERE CAST(prev_start + to_months(CAST(k AS INTEGER)) AS DATE) >= start_date)
                 ELSE start_date END AS eff
  FROM e
), bounded AS (
  SELECT *, MIN(eff) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id
                           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS bound,
         prev_plan = 1 AND plan_id IN (2, 3) AND NOT EXISTS (
           SELECT 1 FROM range(0, 400) AS r(k) WHERE CAST(prev_start + to_months(CAST(k AS INTEGER)) AS DATE) = eff
         ) AS credited
  FROM eff
), pays AS (
  SELECT b.customer_id, b.plan_id, r.k,
         CAST(b.eff + to_months(CAST(r.k * CASE WHEN b.plan_id = 3 THEN 12 ELSE 1 END AS INTEGER)) AS DATE) AS d,
         b.bound, b.credited
  FROM bounded b CROSS JOIN range(0, 40) AS r(k)
  WHERE b.plan_id IN (1, 2, 3)
)
SELECT customer_id, plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, d AS payment_date,
       CAST(CASE WHEN credited AND k = 0 THEN CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) - 9.90 ELSE CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) END AS DECIMAL(18,2)) AS amount,
       CAST(RANK() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS payment_order
FROM pays
WHERE d BETWEEN DATE '2020-01-01' AND DATE '2020-12-31' AND (bound IS NULL OR d < bound)
