WITH t AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount
  FROM customer_transactions
), counted AS (
  SELECT customer_id, txn_date, txn_type,
         CAST(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS amount
  FROM t WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
)
, monthly AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS m, SUM(amount) AS amount
  FROM counted GROUP BY 1, 2
), bounds AS (
  SELECT customer_id, MIN(m) AS first_m, (SELECT MAX(date_trunc('month', txn_date)::DATE) FROM counted) AS last_m
  FROM monthly GROUP BY customer_id
), grid AS (
  SELECT customer_id, CAST(g.m AS DATE) AS m
  FROM bounds, LATERAL (SELECT unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS m) AS g
)
SELECT g.customer_id, strftime(g.m, '%Y-%m') AS year_month,
       CAST(SUM(COALESCE(mo.amount, 0)) OVER (PARTITION BY g.customer_id ORDER BY g.m) AS BIGINT) AS balance
FROM grid g LEFT JOIN monthly mo ON mo.customer_id = g.customer_id AND mo.m = g.m
