WITH t AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount
  FROM customer_transactions
), counted AS (
  SELECT customer_id, txn_date, txn_type,
         CAST(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS amount
  FROM t WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
)
, monthly AS (
  SELECT customer_id, strftime(txn_date, '%Y-%m') AS year_month, SUM(amount) AS amount
  FROM counted GROUP BY 1, 2
)
SELECT customer_id, year_month,
       CAST(SUM(amount) OVER (PARTITION BY customer_id ORDER BY year_month) AS BIGINT) AS balance
FROM monthly
