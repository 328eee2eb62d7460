WITH stints AS (
  SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes
  WHERE end_date <> DATE '9999-12-31'
)
SELECT region_id,
       CAST(quantile_cont(end_date - start_date, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(end_date - start_date, 0.8) AS DOUBLE) AS p80,
       CAST(quantile_cont(end_date - start_date, 0.95) AS DOUBLE) AS p95
FROM stints GROUP BY region_id
