WITH n AS (SELECT DISTINCT * FROM customer_nodes),
marked AS (
  SELECT *, CASE WHEN node_id IS NOT DISTINCT FROM
                      LAG(node_id) OVER (PARTITION BY customer_id ORDER BY start_date)
                 THEN 0 ELSE 1 END AS brk
  FROM n
),
numbered AS (
  SELECT *, SUM(brk) OVER (PARTITION BY customer_id ORDER BY start_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stay
  FROM marked
),
stays AS (
  SELECT customer_id, stay, MIN(start_date) AS s, MAX(end_date) AS e
  FROM numbered GROUP BY customer_id, stay
)
SELECT CAST(SUM(e - s) AS DOUBLE) / COUNT(*) AS avg_days FROM stays
WHERE e <> DATE '9999-12-31'
