WITH RECURSIVE journeys AS (
  SELECT customer_id, list(plan_id ORDER BY start_date, plan_id) AS plans
  FROM (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions) GROUP BY customer_id
), distinct_journeys AS (
  SELECT plans, count(*) AS customers FROM journeys GROUP BY plans
), parts AS (
  SELECT plans, 0 AS place, '' AS pattern, 0 AS length FROM distinct_journeys
  UNION
  SELECT plans, next_place, pattern || CASE WHEN length = 0 THEN '' ELSE '>' END || plans[next_place], length + 1
  FROM (SELECT *, unnest(range(place + 1, len(plans) + 1)) AS next_place FROM parts)
), contained AS (
  SELECT DISTINCT plans, pattern, length FROM parts WHERE length > 0
)
SELECT pattern, length, sum(customers)::BIGINT AS customers,
       sum(customers) / (SELECT count(*) FROM journeys) AS share,
       coalesce(sum(customers) FILTER (plans[-1] = 4), 0)::BIGINT AS churned
FROM contained JOIN distinct_journeys USING (plans)
GROUP BY pattern, length
HAVING 100 * sum(customers) >= (SELECT count(*) FROM journeys)
