SELECT prod_id, CAST(SUM(qty) AS BIGINT) AS quantity FROM retail_sales GROUP BY prod_id
