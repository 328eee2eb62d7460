WITH runs AS (
  SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z ]', '', 'g'), '') AS DECIMAL(18,3)) AS km, TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER) AS duration,
         (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) AS delivered
  FROM (SELECT DISTINCT * FROM runner_orders) AS r
), prices AS (SELECT order_id, SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS p FROM pizza_orders GROUP BY order_id)
SELECT CAST(ROUND(COALESCE(SUM(p), 0) - 0.30 * COALESCE(SUM(COALESCE(runs.km, 0)), 0), 2) AS DECIMAL(18,2)) AS income
FROM prices JOIN runs USING (order_id) WHERE runs.delivered
