SELECT CAST(SUM(products) AS DOUBLE) / COUNT(*) AS avg_products
FROM (SELECT txn_id, COUNT(DISTINCT prod_id) AS products FROM retail_sales GROUP BY txn_id) AS t
