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
)
, pay AS (SELECT customer_id, plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, d AS payment_date,
       CAST(CASE WHEN plan_id = 3 AND LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY d, plan_id) = 1
                 THEN CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) - 9.90 ELSE CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(18,2)) END AS DECIMAL(18,2)) AS amount,
       CAST(RANK() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS payment_order
FROM kept)
, e AS (SELECT DISTINCT * FROM subscriptions), agg AS (
  SELECT customer_id,
         MIN(start_date) FILTER (WHERE plan_id = 0) AS trial_date,
         bool_or(plan_id = 4) AS churned
  FROM e GROUP BY customer_id
), cur AS (
  SELECT customer_id, plan_id AS current_plan FROM (
    SELECT customer_id, plan_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM e
  ) AS x WHERE rn = 1
), fp AS (
  SELECT customer_id, plan_id AS first_paid_plan FROM (
    SELECT customer_id, plan_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn
    FROM e WHERE plan_id IN (1, 2, 3)
  ) AS x WHERE rn = 1
), paid AS (SELECT customer_id, SUM(amount) AS s FROM pay GROUP BY customer_id)
SELECT agg.customer_id, agg.trial_date, fp.first_paid_plan, cur.current_plan, agg.churned,
       CAST(COALESCE(paid.s, 0) AS DECIMAL(18,2)) AS paid_2020
FROM agg JOIN cur USING (customer_id) LEFT JOIN fp USING (customer_id) LEFT JOIN paid USING (customer_id)
