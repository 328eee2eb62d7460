SELECT CAST(order_id AS BIGINT) AS order_id, CAST(customer_id AS BIGINT) AS customer_id,
       CAST(pizza_id AS INTEGER) AS pizza_id, exclusions, extras, order_time
FROM pizza_orders
