SELECT m.product_name, CAST(COUNT(*) AS BIGINT) AS purchases
FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id
GROUP BY m.product_name
ORDER BY purchases DESC, product_name
LIMIT 1
