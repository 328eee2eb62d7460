SELECT CAST(quantile_cont(revenue, 0.25) AS DOUBLE) AS p25,
       CAST(quantile_cont(revenue, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(revenue, 0.75) AS DOUBLE) AS p75
FROM (SELECT txn_id, SUM(qty * price) AS revenue FROM retail_sales GROUP BY txn_id) AS t
