WITH dl AS (SELECT DISTINCT order_id FROM runner_orders WHERE (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')))
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS items
FROM pizza_orders JOIN dl USING (order_id)
GROUP BY order_id ORDER BY items DESC, order_id LIMIT 1
