SELECT s.prod_id, MIN(p.product_name) AS product_name, s.quantity
FROM (SELECT prod_id, CAST(SUM(qty) AS BIGINT) AS quantity FROM retail_sales GROUP BY 1) s
LEFT JOIN product_details p ON p.product_id = s.prod_id GROUP BY s.prod_id, s.quantity
