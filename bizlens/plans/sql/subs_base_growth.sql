WITH RECURSIVE iv AS (
  SELECT customer_id, plan_id, start_date,
         LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_date
  FROM (SELECT DISTINCT * FROM subscriptions WHERE plan_id <> 0) AS e
)
, ends AS (
  SELECT *, CASE WHEN next_date IS NULL AND plan_id = 4 THEN NULL
                 WHEN next_date IS NULL OR next_date >= DATE '2021-01-01' THEN DATE '2021-04-30'
                 ELSE next_date END AS end_date
  FROM iv
), steps(customer_id, plan_id, start_date, end_date, d) AS (
  SELECT customer_id, plan_id, start_date, end_date, start_date FROM ends
  UNION ALL
  SELECT customer_id, plan_id, start_date, end_date, CAST(d + INTERVAL 1 MONTH AS DATE)
  FROM steps WHERE end_date IS NOT NULL AND d < CAST(end_date - INTERVAL 1 MONTH AS DATE)
), months AS (
  SELECT customer_id, plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, d AS payment_date,
         CAST(CASE WHEN plan_id = 3 AND LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY d, start_date, plan_id) = 1
                   THEN CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) - 9.90 ELSE CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) END AS DECIMAL(18,2)) AS amount,
         CAST(RANK() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS payment_order
  FROM steps WHERE plan_id <> 4
), per AS (SELECT strftime(payment_date, '%Y-%m') AS year_month, COUNT(*) AS n FROM months GROUP BY 1)
SELECT year_month, CAST(n AS BIGINT) AS current_count,
       CAST(LAG(n) OVER (ORDER BY year_month) AS BIGINT) AS previous_count,
       CAST(sign(n - LAG(n) OVER (ORDER BY year_month))
            * ((2 * 100 * 100 * abs(n - LAG(n) OVER (ORDER BY year_month)) + LAG(n) OVER (ORDER BY year_month))
               // (2 * LAG(n) OVER (ORDER BY year_month))) AS DOUBLE) / 100 AS growth_pct
FROM per
