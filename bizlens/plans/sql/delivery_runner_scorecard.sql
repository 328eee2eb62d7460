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
)
SELECT runner_id, CAST(COUNT(*) AS BIGINT) AS runs, CAST(COUNT(*) FILTER (WHERE delivered) AS BIGINT) AS delivered,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE delivered) / COUNT(*) AS success_pct,
       AVG(CAST(km AS DOUBLE) * 60 / duration) FILTER (WHERE delivered AND km IS NOT NULL AND duration > 0) AS avg_speed_kmh,
       AVG(CAST(vr.rating AS DOUBLE)) FILTER (WHERE delivered) AS avg_rating
FROM runs LEFT JOIN vr USING (order_id) GROUP BY runner_id
