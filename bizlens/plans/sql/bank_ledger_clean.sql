SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount
FROM customer_transactions
WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal')
  AND txn_amount IS NOT NULL AND txn_amount >= 0
