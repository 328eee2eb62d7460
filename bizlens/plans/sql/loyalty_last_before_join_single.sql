WITH ms AS (
  SELECT s.customer_id, s.order_date, m.product_id, m.product_name, m.price
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
), mem AS (SELECT customer_id, MIN(join_date) AS join_date FROM diner_members GROUP BY customer_id),
before AS (SELECT ms.*, mem.join_date FROM ms JOIN mem USING (customer_id) WHERE order_date < join_date),
ranked AS (
  SELECT customer_id, product_name,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC, product_name) AS rn
  FROM before
)
SELECT customer_id, product_name FROM ranked WHERE rn = 1
