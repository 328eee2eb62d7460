SELECT member, CAST(COUNT(DISTINCT txn_id) AS BIGINT) AS txns,
       100.0::DOUBLE * COUNT(DISTINCT txn_id) / (SELECT COUNT(DISTINCT txn_id) FROM retail_sales) AS pct
FROM retail_sales GROUP BY member
