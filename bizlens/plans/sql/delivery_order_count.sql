SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders FROM pizza_orders
