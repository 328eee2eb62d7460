WITH joined AS (
  SELECT customer_id, min(join_date) AS join_date FROM diner_members GROUP BY customer_id
), data AS (
  SELECT min(order_date) AS first, max(order_date) AS last FROM diner_sales
), observed AS (
  SELECT customer_id, join_date, period, join_date + 30 * period::INTEGER AS since
  FROM joined, range(-50, 50) periods(period), data
  WHERE join_date + 30 * period::INTEGER >= first AND join_date + 30 * period::INTEGER + 29 <= last
), spent AS (
  SELECT o.period, o.customer_id, count(DISTINCT s.order_date) AS visits, coalesce(sum(m.price), 0) AS spend
  FROM observed o LEFT JOIN diner_sales s ON s.customer_id = o.customer_id AND s.order_date BETWEEN o.since AND o.since + 29
  LEFT JOIN diner_menu m USING (product_id) GROUP BY o.period, o.customer_id
)
SELECT period::INTEGER AS period, count(*) AS members, sum(visits)::BIGINT AS visits, sum(spend)::BIGINT AS spend,
       sum(visits) / count(*) AS visits_per_member, sum(spend) / count(*) AS spend_per_member
FROM spent GROUP BY period
