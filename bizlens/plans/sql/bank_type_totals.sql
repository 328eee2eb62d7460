SELECT lower(trim(txn_type)) AS txn_type, CAST(COUNT(*) AS BIGINT) AS txns,
       CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY lower(trim(txn_type))
