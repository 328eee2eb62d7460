SELECT order_id, runner_id, CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END AS pickup_time, TRY_CAST(NULLIF(regexp_replace(distance, '[A-Za-z ]', '', 'g'), '') AS DOUBLE) AS distance,
       TRY_CAST(NULLIF(regexp_replace(duration, '[A-Za-z ]', '', 'g'), '') AS INTEGER) AS duration,
       CASE WHEN (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) THEN NULL ELSE trim(cancellation) END AS cancellation
FROM (SELECT DISTINCT * FROM runner_orders) AS r
