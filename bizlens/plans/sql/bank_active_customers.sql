WITH per AS (
  SELECT strftime(txn_date, '%Y-%m') AS year_month, customer_id,
         SUM(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN 1 ELSE 0 END) AS d,
         SUM(CASE WHEN lower(trim(txn_type)) = 'purchase' THEN 1 ELSE 0 END) AS p,
         SUM(CASE WHEN lower(trim(txn_type)) = 'withdrawal' THEN 1 ELSE 0 END) AS w
  FROM customer_transactions GROUP BY 1, 2
)
SELECT year_month,
       CAST(SUM(CASE WHEN d > 1 AND (p = 1 OR w = 1) THEN 1 ELSE 0 END) AS BIGINT) AS customers
FROM per GROUP BY year_month
