WITH dl AS (SELECT DISTINCT order_id FROM runner_orders WHERE (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')))
SELECT CAST(COUNT(*) FILTER (WHERE NOT (exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null')) AND NOT (extras IS NULL OR lower(trim(extras)) IN ('', 'null'))) AS BIGINT) AS items
FROM pizza_orders JOIN dl USING (order_id)
