WITH t AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount
  FROM customer_transactions
), counted AS (
  SELECT customer_id, txn_date,
         CAST(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS amount
  FROM t WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
)
SELECT customer_id, CAST(SUM(amount) AS BIGINT) AS balance, CAST(COUNT(*) AS BIGINT) AS txns,
       MAX(txn_date) AS last_txn_date
FROM counted GROUP BY customer_id
