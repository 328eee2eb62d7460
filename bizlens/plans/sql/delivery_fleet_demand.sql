WITH cleaned AS (
SELECT order_id, runner_id, CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time, TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z ]', '', 'g'), '') AS DOUBLE) AS distance,
       TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER) AS duration,
       CASE WHEN (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) THEN NULL ELSE trim(cancellation) END AS cancellation
FROM (SELECT DISTINCT * FROM runner_orders) AS r
), runs AS (
  SELECT order_id, runner_id, pickup_time AS a, pickup_time + to_minutes(duration) AS b
  FROM cleaned WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0
), hourly AS (
  SELECT h.h AS hour_start, runs.*, GREATEST(a, h.h) AS seen
  FROM runs, LATERAL (SELECT unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h) AS h
), moments AS (
  SELECT x.hour_start, x.seen, COUNT(*) AS n
  FROM (SELECT DISTINCT hour_start, seen FROM hourly) x
  JOIN hourly y ON y.hour_start = x.hour_start AND y.a <= x.seen AND y.b > x.seen
  GROUP BY ALL
)
SELECT hour_start, COUNT(*) FILTER (WHERE a >= hour_start) AS pickups, COUNT(*) AS runs,
       COUNT(DISTINCT runner_id) AS runners,
       (SELECT MAX(n) FROM moments m WHERE m.hour_start = h.hour_start) AS peak
FROM hourly h GROUP BY hour_start
