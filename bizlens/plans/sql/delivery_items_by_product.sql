WITH dl AS (SELECT DISTINCT order_id FROM runner_orders WHERE (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')))
SELECT o.pizza_id, r.pizza_name, CAST(COUNT(*) AS BIGINT) AS items
FROM pizza_orders o JOIN dl USING (order_id) JOIN pizza_recipes r ON r.pizza_id = o.pizza_id
GROUP BY o.pizza_id, r.pizza_name
