WITH runs AS (
  SELECT DISTINCT order_id, runner_id, CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time,
         TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z ]', '', 'g'), '') AS DECIMAL(18,3)) AS km, TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER) AS duration,
         (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) AS delivered
  FROM (SELECT DISTINCT * FROM runner_orders) AS r
)
SELECT runner_id, order_id, duration, CAST(km AS DOUBLE) AS distance,
       CAST(sign(CAST(km * 1000 AS BIGINT) * 60) * ((2 * abs(CAST(km * 1000 AS BIGINT) * 60) * 100 + (CASE WHEN duration > 0 THEN duration * 1000 END)) // (2 * (CASE WHEN duration > 0 THEN duration * 1000 END))) AS DOUBLE) / 100 AS speed_kmh
FROM runs WHERE delivered AND km IS NOT NULL AND duration IS NOT NULL
