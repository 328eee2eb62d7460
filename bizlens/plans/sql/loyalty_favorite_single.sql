WITH ms AS (
  SELECT s.customer_id, m.product_name
  FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
  WHERE s.customer_id IS NOT NULL
), c AS (
  SELECT customer_id, product_name, COUNT(*) AS purchases FROM ms GROUP BY 1, 2
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY purchases DESC, product_name) AS rn FROM c
)
SELECT customer_id, product_name, 1 AS product_rank, CAST(purchases AS BIGINT) AS purchases
FROM ranked WHERE rn = 1
