WITH ms AS (
  SELECT s.customer_id, s.order_date, m.product_id, m.product_name, m.price
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
), mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members GROUP BY customer_id),
c AS (SELECT DISTINCT customer_id FROM diner_sales WHERE customer_id IS NOT NULL),
v AS (SELECT customer_id, COUNT(DISTINCT order_date) AS visits FROM diner_sales
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
agg AS (
  SELECT customer_id, SUM(price) AS total_spend,
         SUM(COALESCE(price, 0) * 10 * CASE WHEN product_name = 'sushi' THEN 2 ELSE 1 END) AS points
  FROM ms GROUP BY customer_id
),
fav AS (
  SELECT customer_id, product_name,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, product_name) AS rn
  FROM ms GROUP BY customer_id, product_name
)
SELECT c.customer_id, CAST(agg.total_spend AS BIGINT) AS total_spend, CAST(v.visits AS BIGINT) AS visits,
       CAST(COALESCE(agg.points, 0) AS BIGINT) AS points, mem.join_date,
       fav.product_name AS favourite
FROM c JOIN v USING (customer_id)
LEFT JOIN agg USING (customer_id)
LEFT JOIN mem USING (customer_id)
LEFT JOIN fav ON fav.customer_id = c.customer_id AND fav.rn = 1
