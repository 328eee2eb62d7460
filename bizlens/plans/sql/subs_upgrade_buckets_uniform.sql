WITH e AS (SELECT DISTINCT * FROM subscriptions),
pairs AS (
  SELECT t.customer_id, a.start_date - t.start_date AS days
  FROM e t JOIN e a ON a.customer_id = t.customer_id
  WHERE t.plan_id = 0 AND a.plan_id = 3
)
, banded AS (SELECT customer_id, GREATEST(days - 1, 0) // 30 AS band FROM pairs)
SELECT CASE WHEN band = 0 THEN '0-30 days'
            ELSE CAST(30 * band + 1 AS VARCHAR) || '-' || CAST(30 * band + 30 AS VARCHAR) || ' days' END AS bucket,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM banded GROUP BY 1
