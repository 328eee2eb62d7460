SELECT CAST(COUNT(DISTINCT txn_id) AS BIGINT) AS txns FROM retail_sales
