SELECT customer_id, txn_date, txn_type, txn_amount FROM customer_transactions
ORDER BY customer_id, txn_date, txn_type, txn_amount
