WITH ms AS (
  SELECT s.customer_id, s.order_date, m.product_id, m.product_name, m.price
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
)
SELECT customer_id, CAST(SUM(price) AS BIGINT) AS total_spend FROM ms GROUP BY customer_id
