WITH RECURSIVE iv AS (
  SELECT customer_id, plan_id, start_date,
         LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_date
  FROM (SELECT DISTINCT * FROM subscriptions WHERE plan_id <> 0) AS e
)
, ends AS (
  SELECT *, CASE WHEN next_date IS NULL AND plan_id IN (3, 4) THEN NULL
                 WHEN next_date IS NULL OR next_date > DATE '2020-12-31' THEN DATE '2020-12-31'
                 ELSE next_date END AS end_date
  FROM iv
), steps(customer_id, plan_id, start_date, end_date, d) AS (
  SELECT customer_id, plan_id, start_date, end_date, start_date FROM ends
  UNION ALL
  SELECT customer_id, plan_id, start_date, end_date, CAST(d + INTERVAL 1 MONTH AS DATE)
  FROM steps WHERE end_date IS NOT NULL AND d < CAST(end_date - INTERVAL 1 MONTH AS DATE)
), kept AS (
  SELECT * FROM steps WHERE plan_id IN (1, 2, 3) AND d BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
), paid AS (
SELECT customer_id, plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, d AS payment_date,
       CAST(CASE WHEN plan_id = 3 AND LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY d, plan_id) = 1
                 THEN CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) - 9.90 ELSE CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) END AS DECIMAL(18,2)) AS amount,
       CAST(RANK() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS payment_order
FROM kept
), e AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
months AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
held AS (
  SELECT m, customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id
  FROM months JOIN e ON start_date <= last_day(m) GROUP BY ALL
), counts AS (
  SELECT m, COUNT(customer_id) AS customers, COUNT(*) FILTER (WHERE plan_id = 0) AS t,
         COUNT(*) FILTER (WHERE plan_id = 1) AS b, COUNT(*) FILTER (WHERE plan_id = 2) AS p,
         COUNT(*) FILTER (WHERE plan_id = 3) AS a
  FROM months LEFT JOIN held USING (m) GROUP BY m
), more AS (
  SELECT m,
    (SELECT COUNT(*) FROM (SELECT MIN(start_date) AS j FROM e GROUP BY customer_id) x WHERE date_trunc('month', j) = m) AS new_customers,
    (SELECT COUNT(DISTINCT customer_id) FROM e WHERE plan_id = 4 AND date_trunc('month', start_date) = m) AS churned,
    (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) FROM paid WHERE date_trunc('month', payment_date) = m) AS revenue
  FROM months
)
SELECT strftime(m, '%Y-%m') AS year_month, customers, t + b + p + a AS active, b + p + a AS paying,
       t AS trial, b AS basic_monthly, p AS pro_monthly, a AS pro_annual, new_customers, churned,
       new_customers / NULLIF(churned, 0) AS new_per_churned, revenue,
       CAST(revenue AS DOUBLE) / NULLIF(t + b + p + a, 0) AS revenue_per_active
FROM counts JOIN more USING (m)
