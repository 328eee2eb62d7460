WITH runs AS (
  SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z ]', '', 'g'), '') AS DECIMAL(18,3)) AS km, TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER) AS duration,
         (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) AS delivered
  FROM (SELECT DISTINCT * FROM runner_orders) AS r
)
SELECT o.customer_id, CAST(sign(SUM(CAST(runs.km * 1000 AS BIGINT))) * ((2 * abs(SUM(CAST(runs.km * 1000 AS BIGINT))) * 100 + (COUNT(*) * 1000)) // (2 * (COUNT(*) * 1000))) AS DOUBLE) / 100 AS avg_km
FROM pizza_orders o JOIN runs USING (order_id)
WHERE runs.delivered AND runs.km IS NOT NULL GROUP BY o.customer_id
