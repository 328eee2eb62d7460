SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, CAST(COUNT(*) AS BIGINT) AS items
FROM pizza_orders GROUP BY 1
