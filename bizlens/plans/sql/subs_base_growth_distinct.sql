WITH e AS (
  SELECT *, LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_date
  FROM (SELECT DISTINCT * FROM subscriptions) AS s
), iv AS (
  SELECT customer_id, start_date AS a,
         LEAST(COALESCE(CAST(next_date - 1 AS DATE), DATE '2021-04-30'), DATE '2021-04-30') AS b
  FROM e WHERE plan_id IN (1, 2, 3)
), cal AS (
  SELECT CAST(m AS DATE) AS m FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2021-04-01', INTERVAL 1 MONTH)) AS m)
), active AS (
  SELECT DISTINCT iv.customer_id, cal.m FROM iv JOIN cal
    ON iv.a <= iv.b AND iv.a <= CAST(cal.m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AND iv.b >= cal.m
), per AS (
  SELECT strftime(m, '%Y-%m') AS year_month, COUNT(*) AS n FROM active GROUP BY 1
)
SELECT year_month, CAST(n AS BIGINT) AS current_count,
       CAST(LAG(n) OVER (ORDER BY year_month) AS BIGINT) AS previous_count,
       CAST(sign(n - LAG(n) OVER (ORDER BY year_month))
            * ((2 * 100 * 100 * abs(n - LAG(n) OVER (ORDER BY year_month)) + LAG(n) OVER (ORDER BY year_month))
               // (2 * LAG(n) OVER (ORDER BY year_month))) AS DOUBLE) / 100 AS growth_pct
FROM per
