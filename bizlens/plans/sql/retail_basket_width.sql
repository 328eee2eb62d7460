SELECT txn_id, CAST(COUNT(DISTINCT prod_id) AS BIGINT) AS products FROM retail_sales GROUP BY txn_id
