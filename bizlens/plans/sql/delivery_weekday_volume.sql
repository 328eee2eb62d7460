SELECT rpad(lower(dayname(order_time)), 9, ' ') AS weekday, CAST(COUNT(*) AS BIGINT) AS items
FROM pizza_orders GROUP BY 1
