SELECT prod_id, CAST(SUM(qty) AS BIGINT) AS quantity, CAST(SUM(qty * price) AS BIGINT) AS revenue,
       CAST(SUM(qty * price * discount) AS DOUBLE) / 100 AS discount,
       CAST(COUNT(DISTINCT txn_id) AS BIGINT) AS txns,
       100.0::DOUBLE * SUM(qty * price) / (SELECT SUM(qty * price) FROM retail_sales) AS revenue_pct
FROM retail_sales GROUP BY prod_id
