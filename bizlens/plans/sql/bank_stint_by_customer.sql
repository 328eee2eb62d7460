WITH stints AS (
  SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes
  WHERE end_date <> DATE '9999-12-31'
)
SELECT customer_id, CAST(SUM(end_date - start_date) // COUNT(*) AS BIGINT) AS avg_days
FROM stints GROUP BY customer_id
