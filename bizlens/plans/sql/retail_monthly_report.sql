WITH months AS (
  SELECT date_trunc('month', start_txn_time)::DATE AS month, prod_id, count(DISTINCT txn_id) AS txns,
         count(DISTINCT txn_id) FILTER (member) AS member_txns, sum(qty)::BIGINT AS quantity,
         sum(qty * price)::BIGINT AS revenue, sum(qty * price * discount)::BIGINT AS cents
  FROM retail_sales GROUP BY GROUPING SETS ((month, prod_id), (month))
)
SELECT strftime(m.month, '%Y-%m') AS year_month, m.prod_id, d.product_name, m.txns, m.member_txns, m.quantity, m.revenue,
       m.cents / 100 AS discount, (100 * m.revenue - m.cents) / 100 AS net_revenue,
       100 * (m.revenue - b.revenue) / nullif(b.revenue, 0) AS growth_pct
FROM months m
LEFT JOIN months b ON b.prod_id IS NOT DISTINCT FROM m.prod_id AND b.month = m.month - INTERVAL 1 MONTH
LEFT JOIN product_details d ON d.product_id = m.prod_id
