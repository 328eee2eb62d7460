WITH t AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount
  FROM customer_transactions
), counted AS (
  SELECT customer_id, txn_date, txn_type,
         CAST(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS amount
  FROM t WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
)
, monthly AS (
  SELECT customer_id, strftime(txn_date, '%Y-%m') AS ym, SUM(amount) AS amount
  FROM counted GROUP BY 1, 2
), closing AS (
  SELECT customer_id, ym, SUM(amount) OVER (PARTITION BY customer_id ORDER BY ym) AS balance
  FROM monthly
), ends AS (
  SELECT customer_id, COUNT(*) AS months,
         arg_min(balance, ym) AS first_b, arg_max(balance, ym) AS last_b
  FROM closing GROUP BY customer_id
), q AS (
  SELECT COUNT(*) AS k FROM ends
  WHERE months >= 2 AND last_b >= 0 AND first_b > 0
    AND sign(last_b - first_b) * ((2 * abs(last_b - first_b) * 100 * 100 + first_b) // (2 * first_b)) > 500
)
SELECT CAST((2 * 100 * 100 * q.k + c.n) // (2 * c.n) AS DOUBLE) / 100 AS pct
FROM q, (SELECT COUNT(DISTINCT customer_id) AS n FROM customer_transactions) c
