WITH e AS (SELECT DISTINCT * FROM subscriptions),
pairs AS (
  SELECT t.customer_id, a.start_date - t.start_date AS days
  FROM e t JOIN e a ON a.customer_id = t.customer_id
  WHERE t.plan_id = 0 AND a.plan_id = 3
)
SELECT CASE WHEN days BETWEEN 0 AND 30 THEN '0-30 days'
            WHEN days BETWEEN 31 AND 60 THEN '31-60 days'
            WHEN days BETWEEN 61 AND 90 THEN '61-90 days'
            ELSE 'more than 120 days' END AS bucket,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM pairs GROUP BY 1
