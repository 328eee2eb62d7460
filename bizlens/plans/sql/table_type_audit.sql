SELECT 'order_id' AS column_name, 'bigint' AS data_type,
       CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS uncastable_count
FROM runner_orders
UNION ALL
SELECT 'runner_id', 'bigint', COUNT(*) FILTER (WHERE runner_id IS NULL), 0 FROM runner_orders
UNION ALL
SELECT 'pickup_time', 'string', COUNT(*) FILTER (WHERE pickup_time IS NULL),
       COUNT(*) FILTER (WHERE pickup_time IS NOT NULL AND (CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') END) IS NULL) FROM runner_orders
UNION ALL
SELECT 'distance', 'string', COUNT(*) FILTER (WHERE distance IS NULL),
       COUNT(*) FILTER (WHERE distance IS NOT NULL AND NOT regexp_full_match(trim(distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
FROM runner_orders
UNION ALL
SELECT 'duration', 'string', COUNT(*) FILTER (WHERE duration IS NULL),
       COUNT(*) FILTER (WHERE duration IS NOT NULL AND NOT (regexp_full_match(trim(duration), '[+-]?[0-9]+')
                                                           AND TRY_CAST(trim(duration) AS INTEGER) IS NOT NULL))
FROM runner_orders
UNION ALL
SELECT 'cancellation', 'string', COUNT(*) FILTER (WHERE cancellation IS NULL), 0 FROM runner_orders
