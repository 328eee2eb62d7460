WITH runs AS (
  SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z ]', '', 'g'), '') AS DECIMAL(18,3)) AS km, TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER) AS duration,
         (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) AS delivered
  FROM (SELECT DISTINCT * FROM runner_orders) AS r
), po AS (SELECT order_id, MIN(order_time) AS order_time FROM pizza_orders GROUP BY order_id)
SELECT runs.runner_id,
       CAST(sign(SUM(CAST(epoch(runs.pickup_time) - epoch(po.order_time) AS BIGINT))) * ((2 * abs(SUM(CAST(epoch(runs.pickup_time) - epoch(po.order_time) AS BIGINT))) * 100 + (COUNT(*) * 60)) // (2 * (COUNT(*) * 60))) AS DOUBLE) / 100 AS avg_minutes
FROM po JOIN runs USING (order_id)
WHERE runs.pickup_time IS NOT NULL GROUP BY runs.runner_id
