WITH e AS (SELECT DISTINCT * FROM subscriptions),
pairs AS (
  SELECT t.customer_id, a.start_date - t.start_date AS days
  FROM e t JOIN e a ON a.customer_id = t.customer_id
  WHERE t.plan_id = 0 AND a.plan_id = 3
)
SELECT CAST(SUM(days) // COUNT(*) AS BIGINT) AS avg_days FROM pairs
