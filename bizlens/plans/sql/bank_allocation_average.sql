WITH t AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount
  FROM customer_transactions
), counted AS (
  SELECT customer_id, txn_date, txn_type,
         CAST(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS amount
  FROM t WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
), running AS (
  SELECT customer_id, txn_date, strftime(txn_date, '%Y-%m') AS year_month,
         SUM(amount) OVER (PARTITION BY customer_id ORDER BY txn_date
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
  FROM counted
)
, stats AS (
  SELECT customer_id, year_month, SUM(running_balance) // COUNT(*) AS avg_balance
  FROM running GROUP BY customer_id, year_month
), s AS (
  SELECT year_month, SUM(GREATEST(avg_balance, 0)) AS s FROM stats GROUP BY year_month
)
SELECT year_month, CAST(COALESCE(LAG(s) OVER (ORDER BY year_month), s) AS BIGINT) AS allocation FROM s
