SELECT CAST(SUM(qty * price) AS BIGINT) AS revenue FROM retail_sales
