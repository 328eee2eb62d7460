SELECT runner_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS runs
FROM runner_orders WHERE NOT (pickup_time IS NULL OR lower(trim(pickup_time)) IN ('', 'null')) GROUP BY runner_id
