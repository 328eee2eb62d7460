WITH per AS (
  SELECT strftime(start_date, '%Y-%m') AS year_month, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM subscriptions WHERE plan_id IN (1, 2, 3)) AS e GROUP BY 1
)
SELECT year_month, CAST(n AS BIGINT) AS current_count,
       CAST(LAG(n) OVER (ORDER BY year_month) AS BIGINT) AS previous_count,
       CAST(sign(n - LAG(n) OVER (ORDER BY year_month))
            * ((2 * 100 * 100 * abs(n - LAG(n) OVER (ORDER BY year_month)) + LAG(n) OVER (ORDER BY year_month))
               // (2 * LAG(n) OVER (ORDER BY year_month))) AS DOUBLE) / 100 AS growth_pct
FROM per
