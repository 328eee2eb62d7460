WITH t AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount
  FROM customer_transactions
), counted AS (
  SELECT customer_id, txn_date, txn_type,
         CAST(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS amount
  FROM t WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
)
, daily AS (
  SELECT customer_id, txn_date,
         SUM(SUM(amount)) OVER (PARTITION BY customer_id ORDER BY txn_date) AS bal
  FROM counted GROUP BY customer_id, txn_date
), months AS (
  SELECT DISTINCT date_trunc('month', txn_date)::DATE AS s FROM counted
), custs AS (
  SELECT DISTINCT customer_id FROM counted
), grid AS (
  SELECT c.customer_id, m.s, CAST(m.s - to_days(CAST(r.k AS INTEGER)) AS DATE) AS d
  FROM custs c CROSS JOIN months m CROSS JOIN range(1, 31) AS r(k)
), eod AS (
  SELECT g.customer_id, g.s, COALESCE(dl.bal, 0) AS bal
  FROM grid g ASOF LEFT JOIN daily dl ON g.customer_id = dl.customer_id AND g.d >= dl.txn_date
), per AS (
  SELECT s, customer_id, SUM(bal) AS tot FROM eod GROUP BY s, customer_id
)
SELECT strftime(s, '%Y-%m') AS year_month, CAST(SUM(GREATEST(tot, 0)) AS DOUBLE) / 30.0 AS allocation
FROM per GROUP BY s
