WITH runs AS (
  SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z ]', '', 'g'), '') AS DECIMAL(18,3)) AS km, TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER) AS duration,
         (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) AS delivered
  FROM (SELECT DISTINCT * FROM runner_orders) AS r
), vr AS (
  SELECT order_id, rating FROM (
    SELECT order_id, rating, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY rating_id DESC) AS rn
    FROM order_ratings
    WHERE (rating IS NULL OR rating BETWEEN 1 AND 5) AND (comment IS NULL OR length(comment) <= 50)
  ) AS x WHERE rn = 1
),
po AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time, COUNT(*) AS items
       FROM pizza_orders GROUP BY order_id),
j AS (
  SELECT po.*, runs.runner_id, runs.pickup_time, runs.km, runs.duration, vr.rating,
         CAST(epoch(runs.pickup_time) - epoch(po.order_time) AS BIGINT) AS secs,
         CAST(runs.km * 1000 AS BIGINT) * 60 AS sn,
         CASE WHEN runs.duration > 0 THEN runs.duration * 1000 END AS sd
  FROM po JOIN runs USING (order_id) JOIN vr USING (order_id)
  WHERE runs.delivered
)
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time,
       CAST(sign(secs) * ((2 * abs(secs) * 100 + (60)) // (2 * (60))) AS DOUBLE) / 100 AS wait_minutes,
       duration, CAST(sign(sn) * ((2 * abs(sn) * 100 + (sd)) // (2 * (sd))) AS DOUBLE) / 100 AS speed_kmh, CAST(items AS BIGINT) AS items
FROM j
