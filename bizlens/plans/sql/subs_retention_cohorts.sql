WITH e AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions),
joined AS (SELECT customer_id, MIN(start_date) AS j FROM e GROUP BY 1),
state AS (
  SELECT e.customer_id, j, day, arg_max(plan_id, (start_date, plan_id)) AS plan_id
  FROM e JOIN joined USING (customer_id), (SELECT unnest([7, 30, 90, 180, 365]) AS day) d
  WHERE start_date <= j + day AND last_day(j) + day <= DATE '2021-04-30'
  GROUP BY ALL
)
SELECT strftime(j, '%Y-%m') AS cohort, day, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE plan_id <> 4) AS retained,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE plan_id <> 4) / COUNT(*) AS pct
FROM state GROUP BY 1, 2
