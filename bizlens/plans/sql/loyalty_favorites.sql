WITH ms AS (
  SELECT s.customer_id, s.order_date, m.product_id, m.product_name, m.price
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
)
, c AS (SELECT customer_id, product_name, COUNT(*) AS purchases FROM ms GROUP BY 1, 2)
SELECT customer_id, product_name, 1 AS product_rank, CAST(purchases AS BIGINT) AS purchases FROM c
WHERE purchases = (SELECT MAX(purchases) FROM c AS b WHERE b.customer_id = c.customer_id)
