SELECT CAST(SUM(qty) AS BIGINT) AS quantity FROM retail_sales
