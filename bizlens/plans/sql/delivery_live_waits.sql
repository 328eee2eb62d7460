WITH waits AS (
  SELECT order_id, min(order_time) AS order_time FROM pizza_orders GROUP BY order_id
), runs AS (
  SELECT DISTINCT order_id, runner_id, try_cast(nullif(lower(trim(pickup_time)), 'null') AS TIMESTAMP) AS pickup_time,
         CASE WHEN lower(trim(cancellation)) NOT IN ('', 'null') THEN trim(cancellation) END AS cancellation
  FROM runner_orders
)
SELECT order_id, order_time, runner_id, pickup_time, cancellation,
       round(date_diff('second', order_time, pickup_time)::DECIMAL(18, 6) / 60, 2)::DOUBLE AS wait_minutes
FROM waits LEFT JOIN runs USING (order_id)
