WITH paid AS (
  SELECT customer_id, min(start_date) AS day0 FROM subscriptions
  WHERE plan_id IN (1, 2, 3) AND start_date <= DATE '2021-04-30' GROUP BY customer_id
), first_plan AS (
  SELECT p.customer_id, p.day0, min(s.plan_id) AS plan_id FROM paid p
  JOIN subscriptions s ON s.customer_id = p.customer_id AND s.start_date = p.day0 AND s.plan_id IN (1, 2, 3)
  GROUP BY p.customer_id, p.day0
), lives AS (
  SELECT f.customer_id, f.plan_id, min(s.start_date) IS NOT NULL AS gone,
         coalesce(min(s.start_date), DATE '2021-04-30') - f.day0 AS days
  FROM first_plan f LEFT JOIN subscriptions s
    ON s.customer_id = f.customer_id AND s.plan_id = 4 AND s.start_date BETWEEN f.day0 AND DATE '2021-04-30'
  GROUP BY f.customer_id, f.plan_id, f.day0
), days AS (
  SELECT plan_id, days AS day, count(*) AS churned FROM lives WHERE gone GROUP BY plan_id, days
), risk AS (
  SELECT d.plan_id, d.day, d.churned,
         (SELECT count(*) FROM lives l WHERE l.plan_id = d.plan_id AND l.days >= d.day) AS at_risk
  FROM days d
)
SELECT plan_id, day::INTEGER AS day, at_risk, churned,
       (SELECT product(1 - r.churned / r.at_risk) FROM risk r WHERE r.plan_id = risk.plan_id AND r.day <= risk.day) AS survival
FROM risk
