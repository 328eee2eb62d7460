WITH t AS (
  SELECT member, txn_id, SUM(qty) AS qty, SUM(qty * price) AS revenue, SUM(qty * price * discount) AS cents
  FROM retail_sales GROUP BY member, txn_id
)
SELECT member, CAST(COUNT(*) AS BIGINT) AS txns, CAST(SUM(qty) AS BIGINT) AS quantity,
       CAST(SUM(revenue) AS BIGINT) AS revenue, CAST(SUM(cents) AS DOUBLE) / 100 AS discount,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS avg_txn_revenue
FROM t GROUP BY member
