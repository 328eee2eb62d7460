WITH ms AS (
  SELECT s.customer_id, s.order_date, m.product_id, m.product_name, m.price
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
), mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members GROUP BY customer_id)
SELECT ms.customer_id, ms.order_date, ms.product_name, ms.price,
       CASE WHEN mem.join_date IS NOT NULL AND ms.order_date >= mem.join_date THEN 'Y' ELSE 'N' END AS member
FROM ms LEFT JOIN mem ON ms.customer_id = mem.customer_id
