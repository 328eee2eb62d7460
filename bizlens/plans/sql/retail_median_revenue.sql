SELECT CAST(quantile_cont(revenue, 0.5) AS DOUBLE) AS p50
FROM (SELECT txn_id, SUM(qty * price) AS revenue FROM retail_sales GROUP BY txn_id) AS t
