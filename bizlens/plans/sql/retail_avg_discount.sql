SELECT CAST(SUM(qty * price * discount) AS DOUBLE) / (100.0 * COUNT(DISTINCT txn_id)) AS avg_discount
FROM retail_sales
