WITH days AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) = 'deposit' AS put, sum(txn_amount)::BIGINT AS amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount >= 0
  GROUP BY ALL HAVING sum(txn_amount) > 0
), spans AS (
  SELECT *, sum(amount) OVER (PARTITION BY customer_id, put ORDER BY txn_date) AS until
  FROM days
), bounds AS (
  SELECT customer_id, txn_date, put, until - amount AS since, until FROM spans
  UNION ALL  -- what one side has more than the other belongs to no date of the other
  SELECT customer_id, NULL, side, coalesce(max(until) FILTER (put = side), 0),
         greatest(max(until), coalesce(max(until) FILTER (put = side), 0))
  FROM spans, (VALUES (true), (false)) sides(side) GROUP BY customer_id, side
)
SELECT i.customer_id, i.txn_date AS deposit_date, o.txn_date AS out_date,
       (least(i.until, o.until) - greatest(i.since, o.since))::BIGINT AS amount,
       (o.txn_date - i.txn_date)::INTEGER AS days
FROM bounds i JOIN bounds o ON i.customer_id = o.customer_id AND i.put AND NOT o.put
  AND least(i.until, o.until) > greatest(i.since, o.since)
