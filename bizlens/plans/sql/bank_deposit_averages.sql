WITH per AS (
  SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) // COUNT(*) AS mean_amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) = 'deposit' AND txn_amount IS NOT NULL
  GROUP BY customer_id
)
SELECT CAST(SUM(n) // COUNT(*) AS BIGINT) AS avg_deposits,
       CAST(SUM(mean_amount) // COUNT(*) AS BIGINT) AS avg_amount
FROM per
