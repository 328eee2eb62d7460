WITH ms AS (
  SELECT s.customer_id, s.order_date, m.product_id, m.product_name, m.price
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
), mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members GROUP BY customer_id)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS items,
       COALESCE(CAST(SUM(price) AS VARCHAR), '') || ' $' AS amount_spent
FROM ms JOIN mem USING (customer_id)
WHERE order_date < join_date
GROUP BY customer_id
