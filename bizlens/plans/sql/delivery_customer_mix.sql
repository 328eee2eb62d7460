SELECT o.customer_id, r.pizza_name, CAST(COUNT(*) AS BIGINT) AS items
FROM pizza_orders o JOIN pizza_recipes r ON r.pizza_id = o.pizza_id
GROUP BY o.customer_id, r.pizza_name
