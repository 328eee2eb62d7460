WITH ms AS (
  SELECT s.customer_id, s.order_date, m.product_id, m.product_name, m.price
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
)
SELECT DISTINCT customer_id, product_name FROM ms
WHERE order_date = (SELECT MIN(order_date) FROM ms AS b WHERE b.customer_id = ms.customer_id)
