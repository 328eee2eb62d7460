WITH b AS (SELECT DISTINCT txn_id, prod_id AS p FROM retail_sales),
total AS (SELECT COUNT(DISTINCT txn_id) AS n FROM b),
given AS (
  SELECT p AS product_1, CAST(NULL AS VARCHAR) AS product_2, txn_id FROM b
  UNION ALL
  SELECT x.p, y.p, txn_id FROM b x JOIN b y USING (txn_id) WHERE x.p < y.p
), n_given AS (SELECT product_1, product_2, COUNT(*) AS n FROM given GROUP BY ALL),
n_single AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
rules AS (
  SELECT product_1, product_2, p AS consequent, COUNT(*) AS baskets
  FROM given JOIN b USING (txn_id)
  WHERE p <> product_1 AND p IS DISTINCT FROM product_2 GROUP BY ALL
)
SELECT r.product_1, r.product_2, r.consequent, r.baskets, r.baskets / t.n AS support,
       r.baskets / g.n AS confidence, r.baskets / g.n * t.n / s.n AS lift
FROM rules r CROSS JOIN total t
JOIN n_given g ON g.product_1 = r.product_1 AND g.product_2 IS NOT DISTINCT FROM r.product_2
JOIN n_single s ON s.p = r.consequent
