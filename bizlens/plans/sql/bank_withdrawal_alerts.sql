WITH days AS (
  SELECT customer_id, txn_date, sum(txn_amount) AS amount, count(*) AS n FROM customer_transactions
  WHERE lower(trim(txn_type)) = 'withdrawal' AND txn_amount >= 0 GROUP BY customer_id, txn_date
), weeks AS (
  SELECT customer_id, txn_date, sum(amount) OVER w AS withdrawn, sum(n) OVER w AS withdrawals FROM days
  WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT customer_id, txn_date, withdrawn::BIGINT AS withdrawn, withdrawals::BIGINT AS withdrawals
FROM weeks WHERE withdrawn > 2000
