SELECT CAST(SUM(qty * price * discount) AS DOUBLE) / 100 AS discount,
       CAST(ROUND(SUM(qty * price * discount) / 100.0, 2) AS DOUBLE) AS discount_rounded
FROM retail_sales
