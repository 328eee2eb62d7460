SELECT region_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM customer_nodes GROUP BY region_id
