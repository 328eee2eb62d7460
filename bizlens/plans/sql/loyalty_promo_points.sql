WITH ms AS (
  SELECT s.customer_id, s.order_date, m.product_id, m.product_name, m.price
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
), mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members GROUP BY customer_id)
SELECT customer_id,
       CAST(SUM(COALESCE(price, 0) * 10 *
                CASE WHEN order_date < join_date + 7 OR product_name = 'sushi' THEN 2 ELSE 1 END) AS BIGINT) AS points
FROM ms JOIN mem USING (customer_id)
WHERE order_date BETWEEN join_date AND DATE '2021-01-31'
GROUP BY customer_id
