SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS visits
FROM diner_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
