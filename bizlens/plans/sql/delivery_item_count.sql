SELECT CAST(COUNT(*) AS BIGINT) AS items FROM pizza_orders
